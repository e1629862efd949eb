"""SentencePiece encoding using a DataFrame-based lattice, and decoding as a column expression.

Each distinct word in the corpus is segmented once: its substrings are exploded and joined to the
piece table, the matches are grouped into the edges of its lattice, and Spark's `aggregate` runs a
Viterbi search over them. Each document is then encoded by concatenating its words' piece ids. The
ids match those of the SentencePiece library.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.values import literal_array
from gangway.llm.arrays import (
    distinct_pairs,
    to_list_array,
    flatten_list_array,
    offsets_to_row_indices,
)
from gangway.llm.frames import salted_left_join, stored
from gangway.llm.piece_model import ANY_STATE, NO_STATE, PIECE_SCHEMA, Piece, PieceModel
from gangway.llm.text import as_text, iter_chunk_slices, map_texts
from gangway.llm.vocabulary import (
    MAX_COMMON_WORDS,
    WORD_CHUNK_BYTES,
    collect_top_words,
    lookup_word_indices,
    count_words,
)
from gangway.session import get_shuffle_partitions
from gangway.sources.files import temporary_folder

# Limit word length because each lattice is a single row and `aggregate` copies paths at every step.
MAX_LATTICE_BYTES = 512

# Each word has about 30 edges, and a task must sort all of its edges to group them.
_WORDS_PER_TASK = 20_000


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    text_column: str = "text",
    ids_column: str = "piece_ids",
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Replace the text column of `docs` with an array of piece ids, preserving all other columns.

    Null text yields null and empty text yields an empty array. Duplicate rows are preserved, and
    an existing `ids_column` is overwritten. Words longer than `MAX_LATTICE_BYTES` are segmented by
    the same search within their document's task. `common_words` limits the size of the word lookup
    table sent to every task and does not affect the result.
    """
    other_columns = [
        name for name in docs.columns if name not in (text_column, ids_column)
    ]
    keyed_docs = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in other_columns]).alias("others"),
        F.col(text_column).isNotNull().alias("has_text"),
        as_text(text_column).alias("text"),
    ).withColumn("key", F.xxhash64("text"))

    with temporary_folder(docs.sparkSession, "lexicon") as temp_dir:
        words = count_words(keyed_docs, "text", model.words)
        words = stored(
            words.filter(F.octet_length("word") <= MAX_LATTICE_BYTES), temp_dir
        )
        lexicon = stored(segment_words(words, model), temp_dir)
        common_lexicon = collect_top_words(lexicon, common_words).select(
            ["word", "ids"]
        )
        uncommon_words = _extract_uncommon_words(
            keyed_docs, model, common_lexicon["word"]
        ).join(lexicon, "word")
        lexicon_entries = F.collect_set(F.struct("word", "ids")).alias("own_words")
        doc_lexicons = stored(uncommon_words.groupBy("key").agg(lexicon_entries))

    if doc_lexicons.isEmpty():
        # There are no uncommon words to join, so avoid shuffling the texts.
        joined = keyed_docs.join(doc_lexicons.limit(0), "key", "left")
        decompress = lambda texts: texts
    else:
        compressed_docs = keyed_docs.withColumn(
            "text", map_texts(_compress, "text", "binary")
        )
        joined = salted_left_join(compressed_docs, doc_lexicons, "key")
        decompress = _decompress
    ids = _make_encoder(model, common_lexicon, decompress)("text", "own_words")
    return joined.select("others.*", F.when(F.col("has_text"), ids).alias(ids_column))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces are dropped. Null or out-of-range ids decode as the unknown piece, and byte
    pieces that form invalid UTF-8 decode as U+FFFD. With byte fallback and no normalisation, this
    is the inverse of `encode`, except that the space marker U+2581 is decoded as a space.
    """
    ids = F.col(ids) if isinstance(ids, str) else ids
    # Pieces may hold partial characters, so concatenate them as Latin-1 (one character per byte).
    surfaces = [surface.decode("latin-1") for surface in model.surfaces.to_pylist()]
    surface_lookup = literal_array(surfaces, "string")
    unknown_surface = F.lit(surfaces[model.unknown_id])
    parts = F.transform(
        ids,
        lambda piece_id: F.coalesce(F.get(surface_lookup, piece_id), unknown_surface),
    )
    text_bytes = F.encode(F.array_join(parts, ""), "ISO-8859-1")
    if model.adds_space:
        empty_surface_ids = [
            piece_id for piece_id, surface in enumerate(surfaces) if not surface
        ]
        space_prefixed_ids = model.pieces.filter(
            pc.starts_with(model.pieces["text"], " ")
        )["id"].to_pylist()
        first_id = F.when(
            ~F.get(ids, 0).isin(empty_surface_ids), F.get(ids, 0)
        ).otherwise(
            F.get(F.array_except(ids, literal_array(empty_surface_ids, "int")), 0)
        )
        starts_with_space = literal_array(
            np.isin(range(len(surfaces)), space_prefixed_ids).tolist(), "boolean"
        )
        text_bytes = F.substr(
            text_bytes, F.when(F.get(starts_with_space, first_id), 2).otherwise(1)
        )
    return F.make_valid_utf8(text_bytes.cast("string"))


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an `ids` column with the piece ids of each `word`. Words must be distinct and non-empty."""
    pieces = words.sparkSession.createDataFrame(model.pieces, PIECE_SCHEMA)
    start, stop = F.col("start"), F.col("stop")
    min_start = F.greatest(stop - model.longest_piece, F.lit(0))

    num_partitions = max(
        get_shuffle_partitions(words), words.count() // _WORDS_PER_TASK
    )
    partitioned = words.repartition(num_partitions, "word").sortWithinPartitions("word")
    substrings = (
        partitioned.withColumn(
            "stop", F.explode(F.sequence(F.lit(1), F.length("word")))
        )
        .withColumn("start", F.explode(F.sequence(min_start, stop - 1)))
        .withColumn("text", F.substring("word", start + 1, stop - start))
    )
    # An out-of-vocabulary character still gets an edge, with its negated position as the id.
    unknown_piece = Piece("", 0, model.unknown_score, NO_STATE, 1, *ANY_STATE)
    edges = (
        substrings.join(F.broadcast(pieces), "text", "left")
        .filter(F.col("id").isNotNull() | (stop - start == 1))
        .withColumn("id", F.coalesce("id", -stop))
        .fillna(unknown_piece._asdict())
    )
    edge = F.struct(
        "stop", "start", "id", "score", "state", "tail", "first_state", "last_state"
    )
    lattices = edges.groupBy(*words.columns).agg(
        F.sort_array(F.collect_list(edge)).alias("edges")
    )
    return lattices.select(*words.columns, _viterbi_path(model).alias("ids"))


def _viterbi_path(model: PieceModel) -> Column:
    """Run a Viterbi search over `edges`, which must be sorted by `stop` and then `start`.

    `best_paths[i]` is the best path over the first i characters. Ties go to the first path found,
    which has the longest final piece.
    """

    def make_path(score: Column, state: Column, ids: Column) -> Column:
        return F.struct(score.alias("score"), state.alias("state"), ids.alias("ids"))

    def relax_edge(best_paths: Column, edge: Column) -> Column:
        prefix = best_paths[edge.start]
        score = prefix.score + edge.score
        is_allowed = best_paths[edge.stop - edge.tail].state.between(
            edge.first_state, edge.last_state
        )
        candidate = make_path(score, edge.state, F.array_append(prefix.ids, edge.id))
        appended = F.when(is_allowed, F.array_append(best_paths, candidate)).otherwise(
            best_paths
        )
        is_better = (score > best_paths[edge.stop].score) & is_allowed
        replaced = F.array_append(F.slice(best_paths, 1, edge.stop), candidate)
        return (
            F.when(F.size(best_paths) == edge.stop, appended)
            .when(is_better, replaced)
            .otherwise(best_paths)
        )

    def extract_ids(best_paths: Column) -> Column:
        def expand_fallback(piece_id: Column) -> Column:
            fallback = _fallback_ids(F.substring("word", -piece_id, 1), model)
            return F.when(piece_id >= 0, F.array(piece_id)).otherwise(fallback)

        return F.flatten(F.transform(F.element_at(best_paths, -1).ids, expand_fallback))

    empty_path = make_path(F.lit(0.0), F.lit(NO_STATE), F.array().cast("array<int>"))
    initial_paths = F.array(empty_path).cast(
        "array<struct<score: double, state: int, ids: array<int>>>"
    )
    return F.aggregate("edges", initial_paths, relax_edge, extract_ids)


def _fallback_ids(character: Column, model: PieceModel) -> Column:
    if model.first_byte_id is None:
        return F.array(F.lit(model.unknown_id))
    hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
    return F.transform(
        hex_bytes, lambda byte: model.first_byte_id + F.conv(byte, 16, 10).cast("int")
    )


def _extract_uncommon_words(
    docs: DataFrame, model: PieceModel, common_vocabulary: pa.Array
) -> DataFrame:
    """Return `key` and `word` for each text's distinct words that must be joined to the lexicon."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        words_by_text = model.words(texts)
        words = words_by_text.flatten()
        fits_lattice = pc.binary_length(words).to_numpy() <= MAX_LATTICE_BYTES
        uncommon_indices = np.flatnonzero(
            (lookup_word_indices(common_vocabulary, words) < 0) & fits_lattice
        )
        encoded = words.take(uncommon_indices).dictionary_encode()
        row_indices = offsets_to_row_indices(
            np.searchsorted(uncommon_indices, words_by_text.offsets)
        )
        row_indices, codes = distinct_pairs(row_indices, encoded.indices.to_numpy())
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        return to_list_array(encoded.dictionary.take(codes), offsets)

    word_lists = docs.select(
        "key", map_texts(extract_batch, "text", "array<string>", WORD_CHUNK_BYTES)
    )
    return word_lists.toDF("key", "words").select(
        "key", F.explode("words").alias("word")
    )


def _make_encoder(
    model: PieceModel,
    common_lexicon: pa.RecordBatch,
    decompress: Callable[[pa.Array], pa.Array],
):
    """Build a UDF that encodes each text to piece ids, given a lexicon of its uncommon words."""

    def encode_chunk(texts: pa.Array, uncommon_lexicon: pa.StructArray) -> pa.Array:
        words_by_text = model.words(texts)
        words = words_by_text.flatten()
        long_words = words.filter(
            pc.greater(pc.binary_length(words), MAX_LATTICE_BYTES)
        ).unique()
        long_word_ids = pa.array(
            map(model.encode_long_word, long_words.to_pylist()), pa.list_(pa.int32())
        )
        known_words = pa.concat_arrays(
            [common_lexicon["word"], uncommon_lexicon.field("word"), long_words]
        )
        known_ids = [
            ids.cast(long_word_ids.type)
            for ids in (
                common_lexicon["ids"],
                uncommon_lexicon.field("ids"),
                long_word_ids,
            )
        ]
        ids, word_offsets = flatten_list_array(
            pa.concat_arrays(known_ids).take(lookup_word_indices(known_words, words))
        )
        offsets = word_offsets[words_by_text.offsets]
        if model.first_byte_id is None:
            ids, offsets = _merge_unknown(ids, offsets, model.unknown_id)
        return to_list_array(ids, offsets)

    @F.arrow_udf("array<int>")
    def encode_batch(packed: pa.Array, doc_lexicons: pa.Array) -> pa.Array:
        texts = decompress(packed)
        chunks = iter_chunk_slices(texts, WORD_CHUNK_BYTES)
        return pa.concat_arrays(
            [
                encode_chunk(texts[chunk], doc_lexicons[chunk].flatten())
                for chunk in chunks
            ]
        )

    return encode_batch.asNondeterministic()


def _merge_unknown(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, ...]:
    """Collapse consecutive unknown ids within each text into a single id."""
    is_repeat = np.zeros(len(ids) + 1, bool)
    is_repeat[1:-1] = (ids[1:] == unknown_id) & (ids[:-1] == unknown_id)
    is_repeat[offsets] = False
    return ids[~is_repeat[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_repeat), offsets
    )


def _compress(texts: pa.Array) -> pa.Array:
    """Compress each text into a Zstandard frame prefixed with its uncompressed length.

    Texts make up most of the shuffle data, and Spark's shuffle codec compresses them less well.
    """
    codec = pa.Codec("zstd", compression_level=3)
    payloads = texts.cast(pa.binary()).to_pylist()
    packed = [
        len(payload).to_bytes(4, "big") + codec.compress(payload, asbytes=True)
        for payload in payloads
    ]
    return pa.array(packed, pa.binary())


def _decompress(packed: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    payloads = [
        codec.decompress(record[4:], int.from_bytes(record[:4], "big"), asbytes=True)
        for record in packed.to_pylist()
    ]
    return pa.array(payloads, pa.binary()).view(pa.string())
