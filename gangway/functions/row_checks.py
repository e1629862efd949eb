"""Row-level validation for scoring and training."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gangway.functions.values import all_of
from gangway.roles import Roles


def is_scorable(roles: Roles) -> Column:
    """Check that all required columns are non-null."""
    return all_of(F.col(column).isNotNull() for column in roles.required)


def has_label(roles: Roles) -> Column:
    """Check that the label is 0 or 1."""
    return F.col(roles.label).isNotNull() & F.col(roles.label).isin(0, 1)


def is_trainable(roles: Roles) -> Column:
    """Check that a row is valid for training or testing: scorable and with a binary label."""
    return is_scorable(roles) & has_label(roles)


def get_validation_errors(roles: Roles) -> Column:
    """Return an array of a row's validation errors, label errors first; empty for valid rows."""
    label = F.col(roles.label)
    checks = {"label_null": label.isNull(), "label_not_binary": ~label.isin(0, 1)}
    checks.update(
        {f"{column}_null": F.col(column).isNull() for column in roles.required}
    )
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
