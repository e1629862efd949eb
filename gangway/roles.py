"""Column roles: the table metadata that the library requires."""

import json
from dataclasses import asdict, dataclass, field


@dataclass(frozen=True)
class Roles:
    """The role of each column in a table.

    Attributes:
        key: columns that identify a row and determine its cross-validation fold.
        label: the binary target column, 1 or 0.
        categorical: columns one-hot encoded, in this order, at the start of the feature vector.
        numeric: columns placed after the categorical features; missing values are imputed with
            the training mean.
        derived: name and Spark SQL expression of each derived feature; these are placed last.
        required: columns needed to score a row, such as the inputs of `derived`.
        mode_filled: columns whose nulls are imputed with the mode during data preparation.
        watched: categorical columns in which a value unseen in training counts as drift.
        class_names: display names for predictions 0 and 1.
    """

    key: tuple[str, ...] = ()
    label: str | None = None
    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    derived: dict[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    mode_filled: tuple[str, ...] = ()
    watched: tuple[str, ...] = ()
    class_names: tuple[str, str] = ("Negative", "Positive")

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Roles":
        parsed = json.loads(text)
        tuple_fields = {
            name: tuple(value)
            for name, value in parsed.items()
            if isinstance(value, list)
        }
        return cls(**{**parsed, **tuple_fields})


_FAMILY_SIZE = "CAST(sibsp AS BIGINT) + parch + 1"

# The features used to predict survival, and the display names of the two classes.
PASSENGER_ROLES = Roles(
    key=("passenger_id",),
    label="survived",
    categorical=("pclass", "sex", "embarked"),
    numeric=("age", "fare"),
    derived={"family_size": _FAMILY_SIZE, "is_alone": f"IF({_FAMILY_SIZE} = 1, 1, 0)"},
    required=("sibsp", "parch"),
    mode_filled=("embarked",),
    watched=("embarked",),
    class_names=("Not Survived", "Survived"),
)
