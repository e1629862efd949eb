"""Feature engineering jobs: individual preprocessing steps and full feature vector assembly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway import stages
from gangway.functions.row_checks import is_trainable
from gangway.models.preprocessor import SLOT_SCHEMA, Preprocessor
from gangway.operators.categories import fill_nulls_with_modes, learn_modes
from gangway.operators.frequency_index import apply_label_index, rank_labels
from gangway.plans.inputs import load_current_model
from gangway.roles import PASSENGER_ROLES, Roles
from gangway.session import create_local_df
from gangway.sources.model_store import load_preprocessor
from gangway.sources.tables import read_table, replace_table
from gangway.workspace import Workspace, resolve_output_folder

ORDER_ROLES = Roles(
    key=("o_orderkey",),
    categorical=("o_orderstatus", "o_orderpriority"),
    numeric=("o_totalprice",),
    mode_filled=("o_orderpriority",),
)


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the preprocessor, then reload it and return its feature slots."""
    workspace = Workspace(spark, output_dir)
    stages.preprocess(
        read_table(spark, data_dir, "passengers"), PASSENGER_ROLES, workspace
    )
    return create_local_df(
        spark, load_preprocessor(spark, workspace.model).slots(), SLOT_SCHEMA
    )


def fill_category_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing class, sex and port values in new records with the training set modes."""
    columns = PASSENGER_ROLES.categorical
    modes = learn_modes(read_table(spark, data_dir, "passengers"), columns)
    records = read_table(spark, data_dir, "new_passengers").select(
        "record_id", *columns
    )
    return fill_nulls_with_modes(records, modes, count_as="filled_count")


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages and fares in the test set with the training set means."""
    roles = Roles(numeric=PASSENGER_ROLES.numeric)
    preprocessor = Preprocessor.fit(read_table(spark, data_dir, "passengers"), roles)
    imputed = [
        preprocessor.imputed(column).alias(f"{column}_imputed")
        for column in roles.numeric
    ]
    return read_table(spark, data_dir, "holdout_passengers").select(
        "passenger_id", *imputed
    )


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each passenger's family size and whether they travel alone."""
    derived = [F.expr(sql).alias(name) for name, sql in PASSENGER_ROLES.derived.items()]
    return read_table(spark, data_dir, "passengers").select("passenger_id", *derived)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode new records' categories as indices by training frequency and as one-hot arrays."""
    columns = PASSENGER_ROLES.categorical
    preprocessor = Preprocessor.fit(
        read_table(spark, data_dir, "passengers"), Roles(categorical=columns)
    )
    return read_table(spark, data_dir, "new_passengers").select(
        "record_id",
        *(preprocessor.index(column).alias(f"{column}_index") for column in columns),
        *(preprocessor.one_hot(column).alias(f"{column}_ohe") for column in columns),
    )


def index_many_valued_column(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the high-cardinality `ticket` column by frequency and save the labels for reuse."""
    tickets = read_table(spark, data_dir, "passengers").select("passenger_id", "ticket")
    folder = resolve_output_folder(spark, output_dir, "labels")
    labels = replace_table(rank_labels(tickets, "ticket"), f"{folder}/ticket_labels")
    return apply_label_index(tickets, labels, "ticket", key="passenger_id")


def assemble_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled feature vectors for the valid training rows."""
    passengers = read_table(spark, data_dir, "passengers")
    features = (
        Preprocessor.fit(passengers, PASSENGER_ROLES).features().alias("features")
    )
    return passengers.filter(is_trainable(PASSENGER_ROLES)).select(
        "passenger_id", "survived", features
    )


def apply_saved_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deployed model's preprocessor to new records; unscorable rows get null features."""
    features = (
        load_current_model(spark, data_dir).preprocessor.features().alias("features")
    )
    return read_table(spark, data_dir, "new_passengers").select("record_id", features)


def encode_table_by_roles(
    spark: SparkSession,
    data_dir: str,
    table: str = "orders",
    roles: Roles = ORDER_ROLES,
) -> DataFrame:
    """Build feature vectors for any table using only its column roles."""
    df = read_table(spark, data_dir, table)
    imputed = fill_nulls_with_modes(df, learn_modes(df, roles.mode_filled))
    return imputed.select(
        *roles.key, Preprocessor.fit(imputed, roles).features().alias("features")
    )
