"""Detect benchmark contamination in documents, including items with changed numbers, names or units.

Documents and items are normalised to templates, with a typed placeholder for every number, name and
unit, and joined on the hashes of their sliding windows (n-grams). Matches at the same relative offset
form an alignment, which is accepted only if its slots are consistent: item values and document values
map one-to-one. Everything runs in Spark SQL, with no Python on the executors.

A placeholder-heavy window would match any table of numbers. It must therefore match verbatim, unless
it extends an alignment anchored by the item's nearest distinctive window, where a template match suffices.

A common phrase, such as an instruction, may appear in many items and many documents. If it is too
short to meet the coverage threshold alone, it is matched once per document instead of once per item,
then assigned to the items that match another window of that document. This does not affect recall.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    asc,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    get,
    initcap,
    inline,
    last,
    least,
    length,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from solvelake.llm import corpus
from solvelake.operators.joins import lookup
from solvelake.runtime import ScratchSpace, stage

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time and money. UNIT_NAMES take a plural -s; UNIT_FORMS lists all other forms.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree
""".split()
UNIT_FORMS = """
    inch inches foot feet yen percent mm cm km ft mi mg kg oz lb lbs ml sec min hr mph kph % $ € £ ¥
""".split()

# Words that are often capitalised at the start of a sentence and must not be treated as names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for from given he her
    his how if in is it its let of on or she so solve suppose that the their then there these they this to was we were
    what when where which while who why will with you
""".split()

# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana, Bopomofo, Han and Yi.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u312F\u31A0-\u31FF"
    r"\u3400-\uA48F\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
)
# List a-z first as a fast path, so the most common letters skip the Unicode range checks.
_WORD_PATTERN = rf"[a-zA-Z[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]][a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]*+"
_TOKEN_PATTERN = _WORD_PATTERN + r"|\p{L}\p{M}*+|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥]"
_CHAR_AFTER_DIGITS = chr(ord("9") + 1)
_BROADCAST_BYTES = 64 << 20
_ITEM_COLUMNS = ("item", "item_size")
_ITEM_WINDOW_COLUMNS = (
    *_ITEM_COLUMNS,
    "item_at",
    "item_cuts",
    "item_words",
    "item_template",
)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that decide whether a document contains a benchmark item.

    Templates are compared in windows of `window` tokens; a shorter item forms a single window. An item
    with fewer than `min_tokens` tokens must match verbatim, and is skipped as too common only if its
    space-joined tokens are also shorter than `min_chars` characters. An alignment is accepted if its
    fraction of consistent slot values is at least `consistency`. An item matches if accepted alignments
    cover `enough_tokens` of its tokens, or the fraction `enough_share`. In scripts without spaces, each
    character is a token and counts half towards `enough_tokens`, as it carries less information than a word.
    """

    window: int = 8
    min_tokens: int = 5
    consistency: float = 0.8
    enough_tokens: int = 13
    enough_share: float = 0.75
    min_chars: int = 16

    def is_searched(self, tokens: Column) -> Column:
        """Check whether an item with these tokens is long enough to search for."""
        return self.has_template(F.size(tokens)) | (
            length(array_join(tokens, " ")) >= self.min_chars
        )

    def has_template(self, size: Column) -> Column:
        """Check whether `size` tokens are enough for template matching, which allows slot values to differ."""
        return size >= min(self.min_tokens, self.window)

    def is_enough(
        self, num_covered: Column, item_size: Column, num_unspaced: Column | int = 0
    ) -> Column:
        """Check whether `num_covered` tokens meet the coverage threshold. `num_unspaced` of them count half."""
        return (num_covered - num_unspaced / 2 >= self.enough_tokens) | (
            num_covered / item_size >= self.enough_share
        )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    broadcast_bytes: int = _BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document and matching item of `benchmark` (`item_id`, `text`).

    The output columns are `doc_id`, `item_id`, `coverage` (the fraction of item tokens matched),
    `reparameterised` (whether any slot value differs) and `row_key`. Matching ignores punctuation and
    conversion to lower, upper or title case. The benchmark windows are broadcast if their estimated
    size is at most `broadcast_bytes`, and shuffled otherwise.
    """
    with ScratchSpace(docs.sparkSession, "templates") as scratch:
        variant_windows = scratch.stage(
            _case_variant_windows(benchmark, rule), "reading-windows"
        )
        extensions = scratch.stage(_extension_windows(variant_windows), "extensions")
        windows = scratch.stage(
            _mark_common_phrases(
                _standalone_item_windows(variant_windows), extensions, rule
            ),
            "marked-windows",
        )
        common_windows = windows.filter("is_stock")
        shared_hashes = (
            common_windows.select("hash", "is_stock")
            .union(extensions.select("hash", lit(True)))
            .distinct()
        )
        lookup_windows = windows.filter(~col("is_stock")).unionByName(
            shared_hashes, allowMissingColumns=True
        )
        row_bytes = octet_length(to_json(struct("*")))
        all_windows = windows.unionByName(
            extensions.select("hash", "item_template"), allowMissingColumns=True
        )
        bytes_by_width = dict(
            all_windows.groupBy(F.size("item_template")).agg(F.sum(row_bytes)).collect()
        )
        if sum(bytes_by_width.values()) <= broadcast_bytes:
            lookup_windows = broadcast(lookup_windows)
        templates = _with_template(
            docs.select(corpus.row_key(), corpus.text().alias("text"))
        )
        matches = _sliding_windows(
            templates, sorted(bytes_by_width) or [rule.window], rule
        ).join(lookup_windows, "hash")
        matches = scratch.stage(matches.drop("width", "word_hash"), "matches")
        matches = _extend_matches(
            _assign_common_phrases(matches, common_windows),
            extensions,
            _unassigned_matches(matches),
        )
        return stage(
            _filter_by_coverage(_find_consistent_alignments(matches, rule), rule),
            "benchmark-items",
        )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add `contaminated`, the sorted matching `item_ids`, the maximum `coverage`, and `reparameterised`.

    Clean documents, including null and empty ones, get false, an empty array, 0 and false. Null, empty
    and duplicate items have no effect; an item with a null ID flags documents but is omitted from `item_ids`.
    Long texts are not truncated, and rows with duplicate or null IDs are each evaluated on their own
    text. All rows are preserved, and existing columns with these names are replaced.
    """
    findings = find_benchmark_items(docs, benchmark, rule).groupBy("row_key")
    findings = findings.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )

    def build_result(finding: Column) -> Column:
        return struct(
            finding.isNotNull().alias("contaminated"),
            coalesce(finding.item_ids, array()).alias("item_ids"),
            coalesce(finding.coverage, lit(0.0)).alias("coverage"),
            coalesce(finding.reparameterised, lit(False)).alias("reparameterised"),
        )

    return corpus.join_findings(docs, corpus.row_key(), findings, build_result)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the documents that contain no benchmark item, with their columns unchanged."""
    return corpus.exclude_keys(docs, find_benchmark_items(docs, benchmark, rule))


def _with_template(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with its `tokens` and their normalised `template`."""
    units = [*UNIT_NAMES, *(f"{unit}s" for unit in UNIT_NAMES), *UNIT_FORMS]

    def normalise_token(token: Column, word: Column) -> Column:
        is_name = (
            (token != word)
            & token.rlike(r"^\p{Lu}\p{Ll}")
            & ~word.isin(SENTENCE_OPENERS)
        )
        return (
            when(
                word.isin(*NUMBER_WORDS, *units),
                when(word.isin(units), UNIT).otherwise(NUMBER),
            )
            .when(word < _CHAR_AFTER_DIGITS, NUMBER)
            .when(is_name, NAME)
            .otherwise(word)
        )

    tokenised = texts.withColumn(
        "tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    return tokenised.withColumn(
        "template", zip_with("tokens", _words(), normalise_token)
    )


def _sliding_windows(
    templates: DataFrame, widths: list[int], rule: MatchRule
) -> DataFrame:
    """Generate all windows of the given widths, with their 1-based position `at`, `tokens`, `template` and two hashes.

    A window is distinctive (`is_telling`) if it is wide enough and at most half of it is placeholders.
    Every window has a row whose `hash` is its template hash; non-distinctive windows have a second row
    whose `hash` is their `word_hash`. `cuts` holds the 0-based offsets of the first and last token where
    the window boundary splits a multi-word value, and -1 otherwise.
    """
    width = col("width")
    start = col("at")
    num_tokens = F.size("template")
    with_widths = templates.withColumn("width", explode(lit(widths)))
    windows = with_widths.withColumn(
        "at",
        explode(when(num_tokens >= width, sequence(lit(1), num_tokens - width + 1))),
    )

    def get_window_tokens(col_name: str) -> list[Column]:
        tokens = [get(col_name, start + (offset - 1)) for offset in range(max(widths))]
        return [
            token if offset < min(widths) else when(width > offset, token)
            for offset, token in enumerate(tokens)
        ]

    def get_split_offset(offset: Column, direction: int) -> Column:
        splits_value = get("template", start + offset - 1) == get(
            "template", start + offset - 1 + direction
        )
        return when(splits_value, offset).otherwise(-1)

    num_slots = sum(
        when(_is_placeholder(token), 1).otherwise(0)
        for token in get_window_tokens("template")
    )
    is_distinctive = rule.has_template(width) & (2 * num_slots <= width)
    word_hash = xxhash64(lower(array_join(F.slice("tokens", start, width), " ")))
    template_hash = xxhash64(*get_window_tokens("template"))
    hashes = when(is_distinctive, array(template_hash)).otherwise(
        array(template_hash, word_hash)
    )
    return windows.withColumn("hash", explode(hashes)).withColumns(
        {
            "is_telling": is_distinctive,
            "word_hash": word_hash,
            "cuts": array(get_split_offset(lit(0), -1), get_split_offset(width - 1, 1)),
            "tokens": F.slice("tokens", start, width),
            "template": F.slice("template", start, width),
        }
    )


def _case_variant_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Generate each item's windows in original, lower, upper and title case, since case affects name detection."""
    text = corpus.text()
    item = struct(
        col("item_id").cast("bigint").alias("item_id"),
        xxhash64(text).alias("text_hash"),
    )
    cases = {
        "given": text,
        "lower": lower(text),
        "upper": upper(text),
        "title": initcap(text),
    }
    variants = explode(map_from_arrays(lit(list(cases)), array(*cases.values())))
    templates = _with_template(
        benchmark.select(item.alias("item"), variants.alias("reading", "text"))
    )
    templates = templates.filter(rule.is_searched(col("tokens"))).withColumn(
        "item_size", F.size("template")
    )
    windows = _sliding_windows(templates, list(range(1, rule.window + 1)), rule)
    windows = windows.filter(col("width") == least("item_size", lit(rule.window)))
    return windows.select(
        *("reading", "is_telling", "hash", "word_hash", *_ITEM_COLUMNS),
        col("at").alias("item_at"),
        col("cuts").alias("item_cuts"),
        _words().alias("item_words"),
        col("template").alias("item_template"),
    )


def _standalone_item_windows(variant_windows: DataFrame) -> DataFrame:
    """Return the windows that need no anchor: all keyed by word hash, and distinctive ones also by template hash."""
    hashes = array(when(col("is_telling"), col("hash")), "word_hash")
    return variant_windows.select(
        explode(array_compact(hashes)).alias("hash"), *_ITEM_WINDOW_COLUMNS
    ).distinct()


def _extension_windows(variant_windows: DataFrame) -> DataFrame:
    """Return the placeholder-heavy windows, with `anchor_at` set to the nearest distinctive window on each side."""
    # Skip title case: it turns most words into name placeholders, which would match any heading.
    windows = variant_windows.filter(col("reading") != "title")
    by_variant = Window.partitionBy("item", "reading")
    anchor_pos = when(col("is_telling"), col("item_at"))
    anchors = (
        last(anchor_pos, ignorenulls=True).over(by_variant.orderBy(order("item_at")))
        for order in (asc, desc)
    )
    windows = windows.withColumn("anchors", array(*anchors))
    extensions = windows.filter(~col("is_telling") & (col("hash") != col("word_hash")))
    return extensions.select(
        explode(array_compact("anchors")).alias("anchor_at"),
        "hash",
        *_ITEM_WINDOW_COLUMNS,
    ).distinct()


def _mark_common_phrases(
    windows: DataFrame, extensions: DataFrame, rule: MatchRule
) -> DataFrame:
    """Flag each item's most common windows as `is_stock` while they and their extensions stay below the coverage threshold."""
    item_counts = (
        windows.groupBy("hash")
        .agg(count_distinct("item").alias("sharers"))
        .filter(col("sharers") > 1)
    )
    shared_windows = lookup(windows, item_counts, ["hash"], "inner").groupBy(
        *_ITEM_COLUMNS, "item_at"
    )
    shared_windows = shared_windows.agg(F.max("sharers").alias("sharers"))
    by_frequency = Window.partitionBy(*_ITEM_COLUMNS).orderBy(
        desc("sharers"), "item_at"
    )
    # Each window covers at least one more token, so later ranks cannot stay below the threshold.
    top_windows = shared_windows.withColumn(
        "rank", row_number().over(by_frequency)
    ).filter(col("rank") < rule.enough_tokens)
    extension_starts = extensions.groupBy(*_ITEM_COLUMNS, "anchor_at").agg(
        collect_set("item_at").alias("reached")
    )
    top_windows = top_windows.join(
        extension_starts.withColumnRenamed("anchor_at", "item_at"),
        [*_ITEM_COLUMNS, "item_at"],
        "left",
    )
    starts = concat(array("item_at"), coalesce("reached", array()))
    width = least("item_size", lit(rule.window))
    positions = flatten(
        transform(starts, lambda start: sequence(start, start + width - 1))
    )
    num_covered = F.size(
        array_distinct(flatten(collect_list(positions).over(by_frequency)))
    )
    flags = top_windows.select(
        *_ITEM_COLUMNS,
        "item_at",
        (~rule.is_enough(num_covered, col("item_size"))).alias("is_stock"),
    )
    return windows.join(flags, [*_ITEM_COLUMNS, "item_at"], "left").fillna(
        {"is_stock": False}
    )


def _assign_common_phrases(matches: DataFrame, common_windows: DataFrame) -> DataFrame:
    """Assign each document's common-phrase matches to the items it also matches on another window."""
    direct_matches = matches.filter(~col("is_stock"))
    candidates = lookup(
        direct_matches.select("row_key", *_ITEM_COLUMNS).distinct(),
        common_windows,
        _ITEM_COLUMNS,
        "inner",
    )
    return direct_matches.unionByName(
        _unassigned_matches(matches).join(candidates, ["row_key", "hash"])
    )


def _unassigned_matches(matches: DataFrame) -> DataFrame:
    """Return the matched document windows not yet tied to an item: common phrases and placeholder-heavy templates."""
    return matches.filter("is_stock").select(
        "row_key", "hash", "at", "cuts", "tokens", "template", "is_telling"
    )


def _extend_matches(
    matches: DataFrame, extensions: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Append the `candidates` that match an extension at its expected offset from a matched anchor, as `is_extension`."""
    anchor_at = col("item_at").alias("anchor_at")
    shift = (col("at") - col("item_at")).alias("shift")
    expected = lookup(
        matches.select("row_key", *_ITEM_COLUMNS, anchor_at, shift),
        extensions,
        [*_ITEM_COLUMNS, "anchor_at"],
        "inner",
    )
    expected = expected.withColumn("at", col("item_at") + col("shift")).drop(
        "anchor_at", "shift"
    )
    extension_matches = candidates.join(expected, ["row_key", "hash", "at"]).withColumn(
        "is_extension", lit(True)
    )
    return (
        matches.drop("is_stock")
        .withColumn("is_extension", lit(False))
        .unionByName(extension_matches)
    )


def _find_consistent_alignments(matches: DataFrame, rule: MatchRule) -> DataFrame:
    """Group matches by their offset between item and document, and keep the groups with consistent slots.

    Replacing a first name with a full name splits an alignment in two, so the partial values are not checked.
    Each group is evaluated with and without its extensions, so unrelated values next to a copy do not mask it.
    """
    # Guards against hash collisions. A filter would be pushed down into the join, forcing it to slice every window.
    is_equal = expr(
        "if(is_telling or is_extension, template = item_template, words = item_words)"
    )
    tokens = matches.withColumn("words", _words()).select(
        "row_key",
        "item",
        "item_size",
        (col("at") - col("item_at")).alias("shift"),
        "item_at",
        "is_extension",
        concat("cuts", "item_cuts").alias("cuts"),
        posexplode(when(is_equal, arrays_zip("template", "item_words", "words"))).alias(
            "step", "token"
        ),
    )
    token = col("token")
    is_slot = _is_placeholder(token.template)
    is_complete = ~array_contains("cuts", col("step"))
    is_unspaced = token.item_words.rlike(f"^[{_UNSPACED_SCRIPT_RANGES}]")
    position = struct(
        (col("item_at") + col("step")).alias("at"), is_unspaced.alias("is_unspaced")
    )

    def aggregate_alignment(is_included: Column) -> Column:
        return struct(
            collect_set(when(is_included, position)).alias("places"),
            collect_set(when(is_included & is_slot & is_complete, token)).alias(
                "slots"
            ),
            bool_or(is_included & is_slot & (token.item_words != token.words)).alias(
                "differs"
            ),
        )

    variants = array(
        aggregate_alignment(lit(True)), aggregate_alignment(~col("is_extension"))
    ).alias("both")
    alignments = (
        tokens.groupBy("row_key", *_ITEM_COLUMNS, "shift")
        .agg(variants)
        .select("row_key", *_ITEM_COLUMNS, inline("both"))
    )
    distinct_counts = (
        F.size(array_distinct(col("slots")[field])) for field in ("item_words", "words")
    )
    return alignments.filter(
        least(*distinct_counts) >= rule.consistency * F.size("slots")
    )


def _filter_by_coverage(alignments: DataFrame, rule: MatchRule) -> DataFrame:
    """Return the document-item pairs whose alignments meet the coverage threshold."""
    positions = alignments.select(
        "row_key", "item", "item_size", "differs", inline("places")
    )
    items = positions.groupBy("row_key", "item", "item_size").agg(
        F.size(collect_set("at")).alias("covered"),
        F.size(collect_set(when(col("is_unspaced"), col("at")))).alias("unspaced"),
        bool_or("differs").alias("reparameterised"),
    )
    coverage = col("covered") / col("item_size")
    matched_items = items.filter(
        rule.is_enough(col("covered"), col("item_size"), col("unspaced"))
    )
    return matched_items.select(
        "row_key.doc_id",
        "item.item_id",
        coverage.alias("coverage"),
        "reparameterised",
        "row_key",
    )


def _words() -> Column:
    return transform("tokens", lambda token: lower(token))


def _is_placeholder(token: Column) -> Column:
    return token.startswith("<")
