"""Exact deduplication using content-defined chunking.

Chunk boundaries are chosen by hashing adjacent word pairs, so identical passages are split the same way
regardless of their offset. Each distinct chunk gets an ID, and a text's *signature* (the ``recipe`` column) is
its list of chunk IDs. Texts are equal if and only if their signatures are, so grouping and joining only need
the signatures.

Hash collisions are detected and resolved: all chunks with the same hash are grouped once and compared byte for
byte, and those that differ get different IDs. This is the only step that shuffles text, and it shuffles small,
evenly distributed chunks after map-side deduplication.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import row_key, resample_rows, text_or_empty
from tillwise.operators.joins import semi_join, lookup_join
from tillwise.sources.workspace import materialize

WORDS_PER_CHUNK = 128

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]"
# Marks chunk boundaries. Cannot occur in normalised text.
_CHUNK_DELIMITER = "\n"


def find_exact_duplicates(
    docs: DataFrame, words_per_chunk: int = WORDS_PER_CHUNK
) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose texts match after whitespace normalisation.

    Each whitespace run, including leading and trailing ones, is collapsed to one space. Returns one row per
    input row: ``doc_id``, the group's smallest ID as ``keep_id``, ``group_size``, a ``kept`` flag, the
    ``text_sha256`` of the normalised text, and ``row_key``.

    Null and empty texts form one group, and texts are never truncated. A null ID is kept only if its group
    has no non-null ID. Identical rows all count towards ``group_size`` and get the same ``kept`` value.
    Empty input returns an empty result.
    """
    signatures = materialize(compute_chunk_signatures(docs, words_per_chunk))
    groups = signatures.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    joined = lookup_join(
        signatures, materialize(groups.filter(F.col("group_size") > 1)), "recipe"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, words_per_chunk: int = WORDS_PER_CHUNK
) -> DataFrame:
    """Return one row, with all columns, per :func:`find_exact_duplicates` group, even if rows are identical."""
    retained = find_exact_duplicates(docs, words_per_chunk).filter("kept")
    target_counts = retained.groupBy("row_key").agg(
        F.count("*").alias("rows"), F.lit(1).alias("copies")
    )
    return resample_rows(docs, row_key(), target_counts)


def compute_chunk_signatures(
    docs: DataFrame, words_per_chunk: int = WORDS_PER_CHUNK
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``text_sha256`` and ``recipe`` (space-separated chunk IDs).

    A chunk ID is the chunk's hash. On a hash collision, it is suffixed with the chunk's rank among the
    colliding chunks. Only texts affected by a collision are chunked a second time.
    """
    normalised = F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")
    texts = docs.select("doc_id", row_key().alias("row_key"), normalised.alias("text"))
    chunks = split_chunks(F.col("text"), words_per_chunk)
    hashed, collisions = _compute_hashes_and_collisions(
        texts.withColumn("chunks", chunks)
    )
    if collisions.isEmpty():
        return _with_signature(hashed, place_at=lambda position: F.lit(None))

    affected_keys = semi_join(
        hashed.select("row_key", F.explode("hashes").alias("hash")), collisions, "hash"
    )
    rechunked = semi_join(texts, materialize(affected_keys), "row_key").select(
        "row_key", F.posexplode(chunks)
    )
    ranks = materialize(
        _index_colliding_chunks(
            rechunked.toDF("row_key", "position", "chunk"), collisions
        )
    )
    return _with_signature(
        lookup_join(hashed, ranks, "row_key"),
        place_at=partial(F.try_element_at, "places"),
    )


def split_chunks(normalised: Column, words_per_chunk: int) -> Column:
    """Losslessly split newline-free text into chunks of ``words_per_chunk`` words on average."""

    def mark_boundaries(words: Column) -> Column:
        def mark_if_boundary(word: Column, position: Column) -> Column:
            is_boundary = (
                F.xxhash64(F.get(words, position - 1), word) % words_per_chunk == 0
            )
            return F.when(
                is_boundary, F.concat(word, F.lit(_CHUNK_DELIMITER))
            ).otherwise(word)

        return F.array_join(F.transform(words, mark_if_boundary), " ")

    # Bind the word array to a lambda variable so the split is evaluated once rather than once per word.
    delimited = F.transform(F.array(F.split(normalised, " ")), mark_boundaries)[0]
    return F.split(delimited, _CHUNK_DELIMITER)


def _chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _compute_hashes_and_collisions(chunked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their chunk ``hashes``, and each colliding ``hash`` with its chunks (``rivals``).

    To chunk each text only once for both outputs, each text emits one document entry plus one entry per
    chunk, and all entries go through a single aggregation.
    """
    hashes = F.transform("chunks", _chunk_hash)
    digest = F.sha2("text", 256)
    document = F.struct(
        "doc_id", "row_key", digest.alias("text_sha256"), hashes.alias("hashes")
    )
    entries = chunked.select(
        F.inline(F.arrays_zip(F.array(document), F.array_prepend("chunks", None)))
    )
    by_hash = entries.toDF("document", "chunk").groupBy(
        "document", _chunk_hash(F.col("chunk")).alias("hash")
    )
    aggregated = by_hash.agg(
        F.count("*").cast("int").alias("rows"), F.collect_set("chunk").alias("rivals")
    )
    materialized = materialize(aggregated.filter(F.size("rivals") != 1))
    documents = materialized.filter(F.isnotnull("document")).select(
        F.inline(F.array_repeat("document", "rows"))
    )
    return documents, materialized.filter(F.isnull("document")).select("hash", "rivals")


def _index_colliding_chunks(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Build a per-row map from each colliding chunk's position to its rank among chunks with the same hash."""
    colliding = lookup_join(
        chunks.withColumn("hash", _chunk_hash(F.col("chunk"))),
        collisions,
        "hash",
        "inner",
    )
    rank = F.array_position(F.sort_array("rivals"), F.col("chunk"))
    rank_by_position = F.map_from_entries(F.collect_set(F.struct("position", rank)))
    return colliding.groupBy("row_key").agg(rank_by_position.alias("places"))


def _with_signature(
    hashed: DataFrame, place_at: Callable[[Column], Column]
) -> DataFrame:
    def build_chunk_id(chunk_hash: Column, position: Column) -> Column:
        return F.concat_ws("-", F.hex(chunk_hash), place_at(position).cast("string"))

    signature = F.array_join(F.transform("hashes", build_chunk_id), " ")
    return hashed.select("doc_id", "row_key", "text_sha256", signature.alias("recipe"))
