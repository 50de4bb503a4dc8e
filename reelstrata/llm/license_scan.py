"""Detect license notices anywhere in a text, using only built-in Spark functions.

Each text is split into short, overlapping windows of word shingles. The MinHash LSH bands of each
window are joined to an index of template windows, and each candidate match is verified by computing
the exact containment of the template's shingles in the surrounding region.

Windows and bands exist only within the scan's whole-stage codegen loop. Only the words around each
match are shuffled, never the full texts.
"""

from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from reelstrata.llm.corpus import join_findings
from reelstrata.llm.license_templates import TEMPLATES, Template
from reelstrata.sources.tables import create_literal_df

_SHINGLE_WORDS = 3
_WINDOW_SHINGLES = 6
_WINDOW_STRIDE = 4
# The index has at most one row per band and template word, so this bounds the broadcast size.
_MAX_BROADCAST_CHARS = 100_000


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per `doc_id` and detected `license`, with the notice's `containment`.

    Words are case-insensitive runs of letters and digits. Within a license family, only the license
    with the highest containment is reported, including ties. Rows with the same ID, including null,
    are treated as one document. Null or empty texts and notices under three words never match.

    Args:
        documents: DataFrame with `doc_id` and `text` columns.
        templates: The notices to search for.
        min_containment: Minimum fraction of a notice's distinct shingles that must be present.
        miss_rate: Maximum LSH false negative rate for a notice that still meets `min_containment`
            after word substitutions. Determines the number of bands.
    """
    # The worst case is a single-shingle notice, which has the lowest similarity to a window.
    n_bands = bands_needed(1 / _WINDOW_SHINGLES, 1, miss_rate)
    notices = _prepare_notices(documents.sparkSession, templates)
    index = _build_lsh_index(notices, n_bands, min_containment, miss_rate)
    if sum(len(template.notice) for template in templates) <= _MAX_BROADCAST_CHARS:
        notices = broadcast(notices)
        index = broadcast(index)

    tokenized = documents.select("doc_id", _words(col("text")).alias("words"))
    bands = _compute_lsh_bands(tokenized, _WINDOW_STRIDE, n_bands)
    second_row_matches = index.second_row.isNull() | (
        index.second_row == bands.second_row
    )
    matches = bands.join(
        index, (index.first_row == bands.first_row) & second_row_matches
    )

    # Matches for one occurrence imply similar start offsets and deduplicate to one or two regions.
    margin = col("n_words") / 2 + 2 * _WINDOW_SHINGLES
    region_start = (floor((col("start") - col("offset")) / margin) - 1) * margin
    slice_start = greatest(region_start, lit(0)) + 1
    length = col("n_words") + 3 * margin
    region = array_join(
        F.slice("words", slice_start.cast("int"), length.cast("int")), " "
    )
    candidates = matches.select("doc_id", "template", region.alias("region")).distinct()

    candidate_pairs = candidates.join(notices, "template").withColumn(
        "region", split("region", " ")
    )
    shared_shingles = array_intersect("shingles", _shingles(col("region")))
    scored = candidate_pairs.groupBy("doc_id", "family", "license").agg(
        F.max(size(shared_shingles) / size("shingles")).alias("containment")
    )
    max_containment = F.max("containment").over(Window.partitionBy("doc_id", "family"))
    return (
        scored.filter(col("containment") >= min_containment)
        .withColumn("best", max_containment)
        .filter(col("containment") == col("best"))
        .select("doc_id", "license", "containment")
    )


def license_report(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_licenses`, `licenses` and the minimum `containment` for each input row.

    `licenses` holds sorted, comma-separated names. With no match, it is empty and containment null.
    """
    return join_findings(
        documents.select("doc_id"),
        findings,
        count("*").alias("n_licenses"),
        array_join(sort_array(collect_list("license")), ",").alias("licenses"),
        F.min("containment").alias("containment"),
    ).fillna({"n_licenses": 0, "licenses": ""})


def bands_needed(jaccard: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the minimum band count such that (1 - jaccard^rows_per_band)^bands <= `miss_rate`."""
    return ceil(log(miss_rate) / log(1 - jaccard**rows_per_band))


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - _SHINGLE_WORDS + 1, lit(0)))
    ngrams = transform(start_words, lambda _, i: F.slice(words, i + 1, _SHINGLE_WORDS))
    return transform(ngrams, lambda ngram: array_join(ngram, " "))


def _prepare_notices(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    schema = "template int, license string, family string, notice string"
    df = create_literal_df(
        spark, schema, [(i, *template) for i, template in enumerate(templates)]
    )
    return (
        df.select("template", "license", "family", _words(col("notice")).alias("words"))
        .filter(size("words") >= _SHINGLE_WORDS)
        .withColumn("shingles", array_distinct(_shingles(col("words"))))
    )


def _compute_lsh_bands(texts: DataFrame, stride: int, n_bands: int) -> DataFrame:
    """Return one row per window of `words` and band, with its `start` and two MinHash values."""
    words, start = col("words"), col("start")
    last_start = greatest(
        size(words) - _SHINGLE_WORDS - _WINDOW_SHINGLES + stride, lit(0)
    )
    windows = texts.withColumn(
        "start", explode(sequence(lit(0), last_start, lit(stride)))
    )

    hash_cols = [f"word_{i}" for i in range(_WINDOW_SHINGLES + _SHINGLE_WORDS - 1)]
    windows = windows.withColumns(
        {name: xxhash64(get(words, start + i)) for i, name in enumerate(hash_cols)}
    )
    shingles = {
        f"shingle_{i}": when(
            start + i + _SHINGLE_WORDS <= size(words),
            xxhash64(*hash_cols[i : i + _SHINGLE_WORDS]),
        )
        for i in range(_WINDOW_SHINGLES)
    }
    salts = array(*(xxhash64(lit(band)) for band in range(n_bands)))
    banded = windows.withColumns(shingles).withColumn("salt", explode(salts))

    def minhash(salt: Column) -> Column:
        columns = map(col, shingles)
        return least(
            *(when(c.isNotNull(), xxhash64(c.bitwiseXOR(salt))) for c in columns)
        )

    band_rows = {
        "first_row": minhash(col("salt")),
        "second_row": minhash(bitwise_not("salt")),
    }
    return banded.withColumns(band_rows).select(*texts.columns, "start", *band_rows)


def _build_lsh_index(
    notices: DataFrame, n_bands: int, min_containment: float, miss_rate: float
) -> DataFrame:
    """Build an index of the LSH bands for every window of every notice.

    An occurrence of a notice spans a known number of text windows, which gives a lower bound on the
    shingles that the best of them shares with a notice window. When that bound satisfies
    `miss_rate`, bands use two rows to reduce false positives. Otherwise `second_row` is null.
    """
    n_shingles = size("words") - _SHINGLE_WORDS + 1
    guaranteed_span = _WINDOW_SHINGLES - _WINDOW_STRIDE + 1
    n_windows = F.ceil((n_shingles - guaranteed_span) / _WINDOW_STRIDE) + 1
    n_shared = F.ceil(n_shingles * min_containment / n_windows)
    n_in_window = least(n_shingles, lit(_WINDOW_SHINGLES))
    jaccard = n_shared / (_WINDOW_SHINGLES + n_in_window - n_shared)
    use_two_rows = F.pow(1 - jaccard * jaccard, n_bands) <= miss_rate
    return (
        _compute_lsh_bands(notices.select("template", "words"), 1, n_bands)
        .withColumn("second_row", when(use_two_rows, col("second_row")))
        .groupBy("first_row", "second_row", "template", size("words").alias("n_words"))
        .agg(F.min("start").alias("offset"))
    )
