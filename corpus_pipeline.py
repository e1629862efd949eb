"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. Its output is written to Parquet and read back as the
next stage's `docs`. Every stage except the last preserves the input schema.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.llm import plans
from gangway.llm.decontamination import drop_contaminated
from gangway.llm.frames import prepare_text_scan, stored
from gangway.llm.languages import LanguageIdentifier
from gangway.llm.near_duplicates import drop_near_duplicates
from gangway.llm.piece_model import load_piece_model
from gangway.session import build_session
from gangway.sources.files import temporary_folder
from gangway.sources.tables import read_table

# Text in a known language yields matches of five or more bytes; noise yields one or two.
MIN_MATCH_LENGTH = 2.5
MIN_LANGUAGE_SCORE = 0.65


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or blank text, and those classified as junk or toxic.

    The classifier drops nothing if no document in `docs` is labelled.
    """
    docs = prepare_text_scan(docs)
    return docs.filter(plans.is_high_quality(plans.predict_quality(docs, sf_dir)))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to any language in the `lang` column.

    Filtering uses the prediction, not the document's own label. Keeps all rows if none is labelled.
    """
    docs = prepare_text_scan(docs)
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs
    scored_df = docs.select(
        F.struct(docs["*"]).alias("row"), identifier.predict("text").alias("own")
    )
    is_confident = (scored_df.own.score >= MIN_LANGUAGE_SCORE) & (
        scored_df.own.match_length >= MIN_MATCH_LENGTH
    )
    return scored_df.filter(is_confident).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity 0.8).

    Blank texts are never clustered together. Duplicate rows are reduced to one, and rows with a
    null id are dropped.
    """
    return drop_near_duplicates(prepare_text_scan(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Keeps all rows if the benchmark is empty."""
    return drop_contaminated(
        prepare_text_scan(docs), plans.load_benchmark_items(spark, sf_dir)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids with a round-trip check. Null text yields null."""
    return plans.encode_and_verify(prepare_text_scan(docs), load_piece_model())


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Intermediate tables are deleted before returning."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "pipeline") as temp_dir:
        for _, stage in filter_stages:
            docs = stored(stage(spark, docs, sf_dir), temp_dir)
        return stored(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
