"""Detect benchmark contamination in documents, including copies with altered numbers, names or units.

Benchmark items and documents are tokenised, and numbers, names and units are replaced by typed
placeholders. Sliding windows over these templates are hash-joined. Matches with the same relative
offset form one occurrence of the item, which counts if its slots are substituted consistently: each
item value maps to a single value, and distinct names stay distinct.

Each window is also joined on its literal lower-case tokens. This catches copies with changed casing,
which affects name detection, and windows with too few fixed words to form a distinctive template.
Everything is implemented with Spark SQL expressions.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.functions.numbers import null_to_zero
from lendscope.llm.columns import (
    select_id_and_text,
    bind_once,
    text_hash,
    exclude_documents,
    extract_words,
)
from lendscope.operators.joins import join_null_safe
from lendscope.operators.sizing import materialize_and_broadcast_if_small

# A token is a run of letters, a number with its separators, or a currency or per cent sign.
TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+|[\p{Sc}%]"

NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
    """.split())

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = frozenset("""
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre
    kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml l liter liters litre litres gallon gallons cup cups pint pints
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots
    $ € £ ¥ cent cents dollar dollars euro euros yen
    % percent degree degrees
    """.split())

# Maximum number of 64-bit blocks in the Bloom filter, regardless of the benchmark's size.
# With four million benchmark windows, the false positive rate is under 1%.
FILTER_BLOCKS = 2**20

# Placeholder ids. Every other token is represented by its 64-bit hash.
_NUMBER, _NAME, _UNIT = 1, 2, 3
_DOC_KEY_COLUMNS = ["doc_id", "text_hash"]
_ITEM_KEY_COLUMNS = ["item_id", "item_hash", "item_tokens"]


@dataclass(frozen=True)
class MatchConfig:
    """Settings that determine whether a document contains a benchmark item.

    Windows have ``window`` tokens, and a template needs at least ``least_fixed`` non-placeholder
    tokens. A shorter item forms a single window; items under ``shortest_item`` tokens are skipped
    as too common. An item matches if ``passage`` of its tokens (or all of a shorter item) are
    found, and these are either unchanged or make up at least ``coverage`` of the item.
    """

    window: int = 8
    least_fixed: int = 3
    shortest_item: int = 4
    passage: int = 13
    coverage: float = 0.5
    number_words: Collection[str] = NUMBER_WORDS
    units: Collection[str] = UNITS


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    The output has ``doc_id``, ``text_hash``, ``item_id``, the ``coverage`` of the item's tokens, and
    the ``changed_slots`` of its most altered occurrence. Benchmark windows are broadcast if they are
    small enough. Otherwise, only the document windows that pass a Bloom filter are shuffled.
    """
    index = materialize_and_broadcast_if_small(_build_item_windows(benchmark, config))
    widths = F.lit([row["width"] for row in index.select("width").distinct().collect()])
    tokens = _tokenize(select_id_and_text(docs, text_hash().alias("text_hash")), config)
    windows = _explode_windows(
        tokens.withColumn("width", F.explode(widths.cast("array<int>")))
    )
    matches = _apply_bloom_filter(
        windows.select(*_DOC_KEY_COLUMNS, "at", "key", "found"), index
    ).join(index, "key")

    substitutions = F.transform(
        "slots",
        lambda slot: slot.withField("filler", F.get("found", slot["place"])).dropFields(
            "place"
        ),
    )
    positions = F.sequence("item_at", F.col("item_at") + F.col("width") - 1)
    occurrences = matches.groupBy(
        *_DOC_KEY_COLUMNS, *_ITEM_KEY_COLUMNS, F.col("at") - F.col("item_at")
    ).agg(
        _collect_array_union(positions).alias("places"),
        F.size(
            _collect_array_union(F.when(F.col("found") == F.col("original"), positions))
        ).alias("unchanged"),
        _collect_array_union(substitutions).alias("fills"),
    )
    n_changed_slots = F.size(
        F.filter("fills", lambda sub: sub["value"] != sub["filler"])
    )
    item_matches = (
        occurrences.filter(
            _is_consistent_substitution(F.col("fills"))
            | (F.col("unchanged") >= config.passage)
        )
        .groupBy(*_DOC_KEY_COLUMNS, *_ITEM_KEY_COLUMNS)
        .agg(
            F.size(_collect_array_union(F.col("places"))).alias("matched"),
            F.max("unchanged").alias("unchanged"),
            F.max(n_changed_slots).alias("changed_slots"),
        )
        .withColumn("coverage", F.col("matched") / F.col("item_tokens"))
    )
    min_tokens = F.least("item_tokens", F.lit(config.passage))
    is_template_match = (F.col("matched") >= min_tokens) & (
        F.col("coverage") >= config.coverage
    )
    leaks = item_matches.filter((F.col("unchanged") >= min_tokens) | is_template_match)
    return leaks.select(*_DOC_KEY_COLUMNS, "item_id", "coverage", "changed_slots")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, match count ``n_items`` and best match.

    ``item_id``, ``coverage`` and ``changed_slots`` describe the item with the highest coverage, with
    ties broken by the smaller id, and are null for a clean document. Null and empty texts, on either
    side, match nothing. Texts are never truncated. Duplicate items count once, and duplicate
    documents each get a row. Ids may be null, and other columns are ignored. An empty benchmark
    leaves every document clean.
    """
    sort_key = F.struct(-F.col("coverage"), "item_id", "coverage", "changed_slots")
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy(*_DOC_KEY_COLUMNS)
    summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    doc_keys = select_id_and_text(docs).select("doc_id", text_hash().alias("text_hash"))
    return join_null_safe(doc_keys, summary, _DOC_KEY_COLUMNS, "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        null_to_zero("n_items").alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.changed_slots",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


def _tokenize(rows: DataFrame, config: MatchConfig) -> DataFrame:
    """Replace ``text`` with its ``template`` and ``values``, the hashes of its lower-case tokens."""

    def hash_words(words: Collection[str]) -> list[Column]:
        return [F.xxhash64(F.lit(word.lower())) for word in sorted(words)]

    def to_template_token(token: Column, token_hash: Column) -> Column:
        first_char_code = F.ascii(token)
        return (
            F.when(token_hash.isin(hash_words(config.units)), _UNIT)
            .when(token_hash.isin(hash_words(config.number_words)), _NUMBER)
            .when(first_char_code.between(ord("a"), ord("z")), token_hash)
            .when(token.rlike(r"^\p{N}"), _NUMBER)
            .when(token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), _NAME)
            .otherwise(token_hash)
        )

    def canonicalize(tokens: Column) -> Column:
        return bind_once(
            F.transform(tokens, lambda token: F.xxhash64(F.lower(token))),
            lambda hashes: named_struct(
                values=hashes, template=F.zip_with(tokens, hashes, to_template_token)
            ),
        )

    tokenized = bind_once(extract_words("text", TOKEN_PATTERN), canonicalize)
    return rows.select("*", F.inline(F.array(tokenized))).drop("text")


def _explode_windows(tokens: DataFrame) -> DataFrame:
    """Emit two rows per window of ``width`` tokens, keyed by its literal and template hashes."""
    last_start = F.size("values") - F.col("width") + 1
    starts = tokens.withColumn(
        "at", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
    )
    windows = starts.withColumns(
        {
            "found": F.slice("values", "at", "width"),
            "pattern": F.slice("template", "at", "width"),
        }
    )
    join_keys = F.array(F.xxhash64("found"), F.xxhash64("pattern"))
    return windows.select("*", F.posexplode(join_keys).alias("is_template", "key"))


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    items = benchmark.select(
        "item_id", text_hash().alias("item_hash"), "text"
    ).distinct()
    tokens = (
        _tokenize(items, config)
        .withColumn("item_tokens", F.size("values"))
        .filter(F.col("item_tokens") >= config.shortest_item)
        .withColumn("width", F.least("item_tokens", F.lit(config.window)))
    )
    indexed_tokens = F.transform(
        "pattern",
        lambda kind, i: named_struct(kind=kind, value=F.get("found", i), place=i),
    )
    slots = F.filter(
        indexed_tokens, lambda token: token["kind"].isin(_NUMBER, _NAME, _UNIT)
    )
    is_distinctive = F.size("slots").between(1, F.col("width") - config.least_fixed)
    return (
        _explode_windows(tokens)
        .withColumn("slots", slots)
        .filter((F.col("is_template") == 0) | is_distinctive)
        .withColumnsRenamed({"at": "item_at", "found": "original"})
        .select("key", "width", *_ITEM_KEY_COLUMNS, "item_at", "original", "slots")
    )


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Keep windows whose key is in ``index``, plus a few false positives, using a blocked Bloom filter."""
    block = F.pmod(F.shiftright("key", 24), FILTER_BLOCKS)
    mask = F.expr(
        "1L << int(key & 63) | 1L << int(key >> 8 & 63) | 1L << int(key >> 16 & 63)"
    )
    bloom_filter = F.broadcast(
        index.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits"))
    )
    might_contain = (block == F.col("block")) & (F.col("bits").bitwiseAND(mask) == mask)
    return windows.join(bloom_filter, might_contain, "left_semi")


def _collect_array_union(arrays: Column) -> Column:
    """Aggregate arrays into their distinct elements. The result size is bounded by the item length."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _is_consistent_substitution(substitutions: Column) -> Column:
    name_substitutions = F.filter(substitutions, lambda sub: sub["kind"] == _NAME)
    slots = F.array_distinct(
        F.transform(substitutions, lambda sub: sub.dropFields("filler"))
    )
    new_names = F.array_distinct(name_substitutions["filler"])
    return (F.size(slots) == F.size(substitutions)) & (
        F.size(new_names) == F.size(name_substitutions)
    )
