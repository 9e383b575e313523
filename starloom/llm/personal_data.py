"""Detect and redact PII, and the terms that disclose it, using only built-in Spark functions.

Regular expressions match the protected entities: e-mail and IP addresses, card and phone numbers.
Masking them is not enough if other terms co-occur almost exclusively with them. Following
Sánchez and Batet (C-sanitized, 2016), a term discloses an entity if their pointwise mutual
information (PMI) over the corpus reaches a given fraction of the entity's information content:

    log(N n(entity, term) / (n(entity) n(term)))  >=  share * log(N / n(entity))

Here n is the document frequency. In texts that contain the entity, a disclosing term is
generalised to its prefix, or redacted if the prefix also discloses the entity. Texts without an
entity are never modified or shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.execution import (
    fingerprint,
    checkpoint_to_scratch,
    text_or_empty,
    unpack_row,
    pack_row,
)
from starloom.operators.joins import lookup, salted_join
from starloom.schema import quoted
from starloom.storage.scratch import ScratchDirectory

# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_KIND = "term"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REMOVED]"

# Every valid entity contains a match for this cheap prefilter, so most texts can be skipped early.
_ENTITY_PREFILTER_PATTERN = (
    r"@[A-Za-z0-9-]|[0-9]\.[0-9]++\.[0-9]|[0-9](?:[\x20-]?[0-9]){13}|\+[0-9]"
)
_CAPITALISED_TERM_PATTERN = r"(?<![\p{L}\p{M}\p{N}])[\p{Lu}\p{Lt}][\p{L}\p{M}\p{N}]*+"
_LUHN_SUM = """aggregate(sequence(1, length(digits)), 0, (total, place) -> total + CAST(
    IF(place % 2 = 0, translate(substring(digits, -place, 1), '0123456789', '0246813579'),
        substring(digits, -place, 1)) AS INT))"""
_IS_VALID = f"""CASE kind
    WHEN 'ip' THEN forall(split(value, '[.]'), x -> coalesce(try_cast(x AS INT) <= 255, false))
    WHEN 'card' THEN IF(length(digits) BETWEEN 14 AND 19, {_LUHN_SUM} % 10 = 0, false)
    WHEN 'phone' THEN length(digits) BETWEEN 10 AND 15
    ELSE true END"""
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string, covered: int>>"


@dataclass(frozen=True)
class DisclosureCriteria:
    """Thresholds for deciding whether a term discloses an entity.

    The PMI must be at least `share` of the entity's information content. Names need a support of
    only one text; a name is a term that is capitalised in the text or appears inside one of its
    entities. Any other term must co-occur with the entity in `least_texts` distinct texts, because
    otherwise every rare word in a single text and its duplicates would qualify. A term is
    generalised to its first `stem_length` characters.
    """

    share: float = 0.9
    least_texts: int = 2
    stem_length: int = 4


def find_personal_data(
    docs: DataFrame, criteria: DisclosureCriteria = DisclosureCriteria()
) -> DataFrame:
    """Add a `spans` column with the entities and disclosing terms in `text`, sorted by start.

    Each span has a `kind`, a `start` and exclusive `end` in code points, a `replacement`, and
    `covered`, the maximum end offset of the preceding spans. Each entity kind is matched
    independently, leftmost first and without overlaps. Matches that fail validation are dropped.

    Null or empty texts have no spans, and long texts are not truncated. Spans are keyed by text
    only, so duplicate rows get the same spans and ids are unconstrained. Empty input gives empty
    output. Other columns are preserved, except that an existing `spans` column is replaced.
    """
    spark = docs.sparkSession
    text = text_or_empty("row.text")
    rows = docs.select(pack_row())
    is_candidate = text.rlike("[0-9@]") & text.rlike(_ENTITY_PREFILTER_PATTERN)
    candidates = rows.filter(is_candidate).withColumn("fingerprint", fingerprint(text))
    with ScratchDirectory(spark) as scratch:
        texts = candidates.groupBy("fingerprint").agg(
            F.first(text).alias("text"), F.count("*").alias("copies")
        )
        texts = checkpoint_to_scratch(texts, scratch)
        entities = checkpoint_to_scratch(_extract_entities(texts), scratch)
        corpus = rows.select(text.alias("text"))
        terms = _find_disclosing_terms(corpus, texts, entities, criteria, scratch)
        spans = checkpoint_to_scratch(
            _collect_spans(entities.select(*terms.columns).union(terms)),
            ScratchDirectory(spark),
        )

    with_spans = salted_join(candidates, spans, ["fingerprint"], "left")
    all_rows = with_spans.unionByName(
        rows.filter(~is_candidate), allowMissingColumns=True
    )
    return unpack_row(
        all_rows.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))),
        "spans",
    )


def sanitise(
    docs: DataFrame,
    criteria: DisclosureCriteria = DisclosureCriteria(),
    length_column: str | None = None,
) -> DataFrame:
    """Redact the spans that `find_personal_data` detects in `text`. Null texts stay null.

    Overlapping spans are merged and use the first span's replacement. If `length_column` exists,
    it is updated with the new length of each redacted text. Other columns are unchanged.
    """
    with_spans = find_personal_data(docs.select("text", pack_row()), criteria)
    redacted_row = F.col("row").withField("text", F.col("text"))
    if length_column in docs.columns:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        redacted_row = redacted_row.withField(quoted(length_column), length)
    row = F.when(F.size("spans") > 0, redacted_row).otherwise(F.col("row"))
    return unpack_row(
        with_spans.withColumn("text", _redact_text()).withColumn("row", row)
    )


def _find_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return one row per regex match, with offsets from a running sum of match and gap lengths."""

    def extract_matches(kind: str, pattern: str) -> Column:
        values = F.regexp_extract_all("text", F.lit(pattern), 0).alias("value")
        gaps = F.transform(F.split("text", pattern, -1), F.length).alias("gap")
        return F.struct(
            F.lit(kind).alias("kind"), F.arrays_zip(values, gaps).alias("found")
        )

    keys = ("fingerprint", "copies")
    by_kind = texts.select(
        *keys, F.inline(F.array(*map(extract_matches, patterns, patterns.values())))
    )
    matches = by_kind.select(*keys, "kind", F.posexplode("found")).select("*", "col.*")
    running_window = Window.partitionBy("fingerprint", "kind").orderBy("pos")
    end = F.sum(F.col("gap") + F.length("value")).over(running_window).cast("int")
    with_end = matches.dropna(subset="value").select(
        *keys, "kind", "value", end.alias("end")
    )
    return with_end.withColumn("start", F.col("end") - F.length("value"))


def _extract_entities(texts: DataFrame) -> DataFrame:
    matches = _find_matches(texts, ENTITY_PATTERNS)
    valid = matches.withColumn(
        "digits", F.regexp_replace("value", "[^0-9]", "")
    ).filter(_IS_VALID)
    return valid.selectExpr(
        "fingerprint",
        "copies",
        "kind",
        "start",
        "end",
        "value",
        "concat('[', upper(kind), ']') AS replacement",
        "concat(kind, ':', IF(kind IN ('card', 'phone'), digits, lower(value))) AS entity",
    )


def _find_disclosing_terms(
    corpus: DataFrame,
    texts: DataFrame,
    entities: DataFrame,
    criteria: DisclosureCriteria,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the spans of terms that disclose an entity in the same text."""
    entity_texts = checkpoint_to_scratch(
        lookup(texts, _build_entity_profiles(entities), ["fingerprint"]), scratch
    )
    cooccurrences = _find_cooccurrences(entity_texts, criteria)
    joint_counts = cooccurrences.groupBy("profile", "n_entity", "unit").agg(
        F.sum("copies").alias("n_both"),
        (F.bool_or("is_name") | (F.count("*") >= criteria.least_texts)).alias(
            "supported"
        ),
    )
    units = F.explode(_terms_and_stems(F.col("text"), criteria)).alias("unit")
    doc_frequencies = (
        corpus.select(units).groupBy("unit").agg(F.count("*").alias("n_unit"))
    )
    pair_stats = lookup(joint_counts.filter("supported"), doc_frequencies, ["unit"])

    information_content = F.log(F.lit(corpus.count()) / F.col("n_entity"))
    pmi = information_content + F.log(F.col("n_both") / F.col("n_unit"))
    disclosing_pairs = pair_stats.filter(
        (pmi > 0) & (pmi >= criteria.share * information_content)
    )
    disclosing_pairs = checkpoint_to_scratch(
        disclosing_pairs.select("profile", "unit"), scratch
    )
    flagged_units = lookup(cooccurrences, disclosing_pairs, ["profile", "unit"]).select(
        "fingerprint", "unit"
    )
    flagged_units = checkpoint_to_scratch(flagged_units.distinct(), scratch)

    affected_texts = entity_texts.join(
        flagged_units.select("fingerprint").distinct(), "fingerprint", "left_semi"
    )
    terms = _find_matches(affected_texts, {TERM_KIND: TERM_PATTERN}).withColumn(
        "unit", _fold_case(F.col("value"))
    )
    terms = lookup(terms, flagged_units, ["fingerprint", "unit"])
    stems = terms.withColumn("unit", _stem(F.col("unit"), criteria))
    checked_stems = lookup(
        stems,
        flagged_units.withColumn("tells", F.lit(True)),
        ["fingerprint", "unit"],
        "left",
    )
    is_stem_safe = F.isnull("tells") & (F.length("value") > criteria.stem_length)
    replacement = (
        F.when(is_stem_safe, F.col("unit"))
        .otherwise(REDACTION_PLACEHOLDER)
        .alias("replacement")
    )
    return checked_stems.select("fingerprint", "kind", "start", "end", replacement)


def _build_entity_profiles(entities: DataFrame) -> DataFrame:
    """Return each text's entity `profiles` and the entities' matched strings (`spelling`).

    Entities that occur in the same set of texts have identical statistics and share one profile.
    A long list of addresses is therefore paired with its text's terms once, not once per address.
    """
    mentions = entities.groupBy("fingerprint", "copies", "entity").agg(
        F.concat_ws(" ", F.collect_set("value")).alias("spelling")
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("fingerprint")).alias("profile"),
        F.sum("copies").alias("n_entity"),
        F.count("*").alias("texts"),
    )
    mentions_with_stats = salted_join(mentions, entity_stats, ["entity"])
    return mentions_with_stats.groupBy("fingerprint").agg(
        F.collect_set(F.struct("profile", "n_entity", "texts")).alias("profiles"),
        F.concat_ws(" ", F.collect_list("spelling")).alias("spelling"),
    )


def _find_cooccurrences(
    entity_texts: DataFrame, criteria: DisclosureCriteria
) -> DataFrame:
    """Pair each text's terms and stems with its profiles, if they can reach minimum support."""
    capitalised = F.regexp_extract_all("text", F.lit(_CAPITALISED_TERM_PATTERN), 0)
    names = F.concat_ws(
        " ", capitalised, "spelling", F.regexp_replace("spelling", "[0-9]+", " ")
    )
    tokenized = entity_texts.withColumns(
        {
            "units": _terms_and_stems(F.col("text"), criteria),
            "names": _terms_and_stems(names, criteria),
        }
    )
    explode_units_sql = """inline(concat(
        transform(array_intersect(units, names), x -> struct(x AS unit, true AS is_name)),
        transform(array_except(units, names), x -> struct(x AS unit, false AS is_name))))"""
    units = tokenized.selectExpr("fingerprint", "copies", "profiles", explode_units_sql)
    pairs = units.select(
        "fingerprint", "copies", "unit", "is_name", F.inline("profiles")
    )
    return pairs.filter(F.col("is_name") | (F.col("texts") >= criteria.least_texts))


def _fold_case(text: Column) -> Column:
    """Lowercase and normalize the Greek final sigma, so the result is independent of context."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _stem(term: Column, criteria: DisclosureCriteria) -> Column:
    return F.concat(F.substring(term, 1, criteria.stem_length), F.lit("*"))


def _terms_and_stems(text: Column, criteria: DisclosureCriteria) -> Column:
    def with_stems(terms: Column) -> Column:
        stems = F.transform(terms, lambda term: _stem(term, criteria))
        return F.concat(terms, F.array_distinct(stems))

    terms = F.array_distinct(
        F.regexp_extract_all(_fold_case(text), F.lit(TERM_PATTERN), 0)
    )
    # Bind the terms to a lambda argument so they are extracted once despite being used twice.
    return F.transform(F.array(terms), with_stems)[0]


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each text's spans into a sorted array, dropping terms contained in an entity."""
    kinds = F.array(*map(F.lit, [*ENTITY_PATTERNS, TERM_KIND]))
    ranked = spans.withColumn("rank", F.array_position(kinds, F.col("kind")))
    span_window = Window.partitionBy("fingerprint").orderBy("start", "rank")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = ranked.withColumn("covered", F.coalesce(max_previous_end, F.lit(0)))
    filtered = with_coverage.filter(
        (F.col("kind") != TERM_KIND) | (F.col("end") > F.col("covered"))
    )
    span = F.struct("kind", "start", "end", "replacement", "covered").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rank", span)))["span"]
    return filtered.groupBy("fingerprint").agg(sorted_spans.alias("spans"))


def _redact_text() -> Column:
    """Return `text` with its `spans` replaced, using UTF-32 to slice by offset without a scan."""

    def slice_sql(start: str, end: str) -> str:
        # Prepend a byte order mark so the decoder does not consume one that belongs to the text.
        bytes_sql = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {bytes_sql}), 'UTF-32')"

    span_sql = f"IF(s.start < s.covered, '', concat({slice_sql('s.covered', 's.start')}, s.replacement))"
    tail_sql = slice_sql("array_max(spans.end)", "length(text)")
    lambda_sql = (
        f"wide -> concat(array_join(transform(spans, s -> {span_sql}), ''), {tail_sql})"
    )
    redacted_sql = (
        f"transform(array(encode(make_valid_utf8(text), 'UTF-32')), {lambda_sql})[0]"
    )
    return F.expr(f"IF(size(spans) = 0, text, {redacted_sql})")
