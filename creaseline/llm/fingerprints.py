"""Document fingerprints by improved consistent weighted sampling (Ioffe, 2010), without UDFs.

For each sample, a term draws r and c from Gamma(2, 1) and b from Uniform(0, 1), seeded by the term
alone. Its weight w is quantised to step t = floor(ln(w) / r + b), giving the hash value
c / exp(r * (t - b + 1)), stored as `bid`. The sample is the term and step with the minimum hash
value. Two weighted sets produce the same sample with probability equal to their generalised Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.

Term frequencies are computed within each row and hash values are aggregated map-side, so only one
signature per row is shuffled, regardless of how frequent a term or text is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SAMPLES = 64
SAMPLE_BITS = 24

_SAMPLE_MASK = (1 << SAMPLE_BITS) - 1
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The minimum hash value times the set's total weight is exponentially distributed. It exceeds this
# threshold once in 10^17 samples, ten orders of magnitude rarer than a collision between samples.
_HASH_PRUNING_THRESHOLD = 40


def fingerprint_documents(
    docs_df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `keys` and the weighted MinHash `signature` of its full `text`.

    Terms are lowercased, whitespace-delimited words, weighted by term frequency. Identical texts
    have identical signatures, and null or empty texts have an empty signature. Duplicate rows are
    collapsed, while rows with the same keys (including null keys) but different words stay
    separate. Other columns are ignored, and empty input returns an empty result.
    """
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    word_hashes = F.transform(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), lambda w: F.xxhash64(w)
    )
    is_boundary_sql = "NOT get(words, place - 1) <=> get(words, place)"
    term_count_sql = "struct(words[end - 1] AS term, end - borders[number] AS weight)"
    key_aliases = _make_key_aliases(keys)
    sets_df = (
        docs_df.select(*keys, F.sort_array(word_hashes))
        .toDF(*key_aliases, "words")
        .selectExpr(
            "*",
            f"filter(sequence(0, size(words)), place -> {is_boundary_sql}) AS borders",
        )
        .selectExpr("*", "slice(borders, 2, size(borders)) AS ends")
        .selectExpr(
            *key_aliases, f"transform(ends, (end, number) -> {term_count_sql}) AS terms"
        )
    )
    return compute_weighted_signatures(sets_df, key_aliases, samples, seed).toDF(
        *keys, "signature"
    )


def compute_weighted_signatures(
    sets_df: DataFrame, keys: Sequence[str], samples: int = NUM_SAMPLES, seed: int = 0
) -> DataFrame:
    """Return each row's `keys` and the `signature` of its `terms` array of (`term`, `weight`).

    Any positive weights are supported, such as TF-IDF. Terms must be unique within a row; a null
    term is treated like any other. Terms with null, non-positive or non-finite weights are ignored,
    and a set with no remaining terms has an empty signature. Duplicate rows are collapsed.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    key_aliases = _make_key_aliases(keys)
    valid_terms_sql = "filter(terms, t -> t.weight > 0 AND t.weight < double('inf'))"
    total_weight_sql = "aggregate(terms, 0D, (total, t) -> total + t.weight)"
    terms_df = (
        sets_df.select(*keys, F.expr(valid_terms_sql))
        .toDF(*key_aliases, "terms")
        .selectExpr(
            "*",
            "xxhash64(terms) AS content",
            f"{total_weight_sql} / {_HASH_PRUNING_THRESHOLD} AS scale",
        )
        .selectExpr(*key_aliases, "content", "scale", "inline_outer(terms)")
    )
    min_hashes_sql = ", ".join(
        f"min(bid) FILTER (WHERE sample = {i})" for i in range(samples)
    )
    signature_sql = f"transform(array_compact(array({min_hashes_sql})), bid -> int(bid & {_SAMPLE_MASK}))"
    signatures_df = (
        _compute_minhash_candidates(terms_df, samples, seed)
        .groupBy(*key_aliases, "content")
        .agg(F.expr(signature_sql))
    )
    return signatures_df.drop("content").toDF(*keys, "signature")


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples.

    The estimate is unbiased, with a standard error of at most 1 / (2 * sqrt(samples)). Two empty
    signatures have similarity 1.
    """
    num_matches = F.size(
        F.array_remove(F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
    )
    return F.when(left == right, 1.0).otherwise(
        num_matches / F.greatest(F.size(left), F.size(right))
    )


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hexadecimal string with a fixed width per sample."""
    hex_samples = F.transform(
        signature, lambda sample: F.lpad(F.hex(sample), SAMPLE_BITS // 4, "0")
    )
    return F.lower(F.array_join(hex_samples, ""))


def _make_key_aliases(keys: Sequence[str]) -> list[str]:
    """Return aliases that cannot collide with internal columns. Aliasing preserves partitioning."""
    return [f"key_{i}" for i in range(len(keys))]


def _compute_minhash_candidates(
    terms_df: DataFrame, samples: int, seed: int
) -> DataFrame:
    """Compute each term's hash value for every `sample` in which it could be the minimum.

    The `bid` column packs the hash value into the high bits and the term and step into the low bits.

    A Gamma(2, 1) draw is the sum of two exponential draws, and either one's fraction of the sum is
    uniform and independent of the sum. Three uniform draws therefore suffice:
    c = -ln(first * second), whose first fraction is `above`, and r = -ln(below * above), whose
    first fraction is b. Step 0 then covers weights from `below` to 1 / `above` with hash value
    -ln(first), and each further step multiplies the value by below * above. This gives a lower
    bound for pruning that needs no logarithm.
    """

    def build_uniform_sql(bits_sql: str) -> str:
        return f"(shiftrightunsigned({bits_sql}, 12) + 0.5D) * {2**-52}D"

    scaled_hash_sql = f"bigint(least(bid * scale, 1) * {1 << 62 - SAMPLE_BITS})"
    seeded_cols = {
        "term": F.xxhash64("term", F.lit(seed)),
        "weight": F.col("weight").cast("double"),
    }
    return (
        terms_df.withColumns(seeded_cols)
        .selectExpr("*", f"explode(sequence(0, {samples - 1})) AS sample")
        .selectExpr("*", "xxhash64(term ^ sample) AS bits")
        .selectExpr(
            "*",
            f"{build_uniform_sql('bits')} AS first",
            f"{build_uniform_sql('xxhash64(bits)')} AS second",
            f"{build_uniform_sql('xxhash64(~bits)')} AS below",
        )
        .filter(
            "weight IS NULL OR (1 - first) * if(weight = 1, 1, below) * scale < weight"
        )
        .selectExpr("*", "if(weight = 1, NULL, log(first * second, first)) AS above")
        .selectExpr(
            "*", "if(weight = 1, 0, floor(log(below * above, below / weight))) AS step"
        )
        .selectExpr(
            "*", "-ln(first) * if(step = 0, 1, pow(below * above, step)) AS bid"
        )
        .withColumn(
            "bid",
            F.expr(
                f"shiftleft({scaled_hash_sql}, {SAMPLE_BITS}) | ((term ^ step) & {_SAMPLE_MASK})"
            ),
        )
    )
