"""PII pseudonymization with surrogates of the same type, using only native Spark expressions.

Each mention is normalized to an *identity*, so ``(212) 555-0100`` and ``212-555-0100`` resolve to
one entity. Each entity in the corpus gets one surrogate, generated with a secret key and formatted
to match each mention. Equal values therefore stay equal, within and across documents.

Distinct values stay distinct: a surrogate that collides with a real entity in the corpus or with
another surrogate is regenerated. The exception is given names, a small set that is permuted
instead. Surrogates are generated per entity, not per mention, and the join back to the mentions is
salted to handle skew. Only texts that pass a cheap prefilter are fully scanned and shuffled to join
with their edits; all others pass straight through.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from riskframe.functions.literals import quoted
from riskframe.llm.keyed import (
    ROW_KEY,
    SaltedGroups,
    join_results,
    row_key,
    unique_column_name,
)
from riskframe.llm.pii_kinds import (
    GIVEN_NAME,
    PREFIXED_SURNAME_PATTERN,
    PII_TYPES,
    PHONE,
    SURNAME,
    WORD_END,
    WORD_START,
    KeyedRandom,
    PiiType,
    Normalization,
    split_chars,
    copy_case,
    keyed_hash,
)
from riskframe.operators.columns import union_all
from riskframe.sources.workspace import materialize

ATTEMPTS_PER_LENGTH = 4
MAX_ATTEMPTS = 64
ENTITY_KEY = ["kind", "identity"]


def _mention_pattern(text: Column) -> Column:
    """Build a per-text regex for all PII types; a surname seen with a prefix matches anywhere."""
    base_pattern = "|".join(
        f"{pii_type.label}(?:{pii_type.value})"
        for pii_type in PII_TYPES
        if pii_type is not SURNAME
    )
    surname_matches = regexp_extract_all(text, lit(PREFIXED_SURNAME_PATTERN), 1)
    surnames = array_distinct(
        flatten(transform(surname_matches, lambda name: split(name, " ")))
    )
    alternation = concat_ws("|", lit(base_pattern), sort_array(surnames, asc=False))
    return concat(lit(f"{WORD_START}(?:"), alternation, lit(f"){WORD_END}"))


def _may_contain_pii(text: Column) -> Column:
    """Prefilter texts with no false negatives. Fast, since most characters cannot start a match."""
    clue_patterns = "|".join(pii_type.clue for pii_type in PII_TYPES if pii_type.clue)
    full_patterns = "|".join(
        f"{pii_type.label}(?:{pii_type.value})"
        for pii_type in PII_TYPES
        if not pii_type.clue
    )
    prefilter_pattern = rf"(?=[^\p{{Ll}} ])(?:{clue_patterns}|{WORD_START}(?:{full_patterns}){WORD_END})"
    return text.isNotNull() & text.rlike(prefilter_pattern)


def _dispatch_by_pii_type(build_expr: Callable[[PiiType], Column]) -> Column:
    return coalesce(
        *(
            when(col("kind") == pii_type.name, build_expr(pii_type))
            for pii_type in PII_TYPES
        )
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(
            segments, replacements, lambda left, right: concat_ws("", left, right)
        ),
        "",
    )


def find_mentions(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per mention: the document's `ROW_KEY`, its index ``number``, and its parts."""
    text = col(quoted(text_col))
    mention = col("mention")
    value = col("value")
    matches = regexp_extract_all(text, _mention_pattern(text), 0).alias("found")
    # Only phone numbers can depend on a lookbehind to match, and so match no type once extracted.
    type_cases = (
        when(mention.rlike(f"^{pii_type.label}(?:{pii_type.value})$"), pii_type.name)
        for pii_type in PII_TYPES
    )
    normalized_values = {
        Normalization.EXACT: value,
        Normalization.ANY_CASE: lower(value),
        Normalization.ANY_SEPARATORS: regexp_replace(value, r"\W", ""),
    }
    # posexplode_outer avoids a second regex scan of each text just to check for an empty array.
    return (
        docs.select(*row_key(id_col, text_col), matches)
        .select(*ROW_KEY, posexplode_outer("found").alias("number", "mention"))
        .filter(mention.isNotNull())
        .withColumn("kind", coalesce(*type_cases, lit(PHONE.name)))
        .withColumn(
            "label",
            _dispatch_by_pii_type(
                lambda pii_type: regexp_extract(mention, f"^{pii_type.label}", 0)
            ),
        )
        .withColumn("value", substr(mention, length("label") + 1))
        .withColumn(
            "identity",
            _dispatch_by_pii_type(
                lambda pii_type: normalized_values[pii_type.spelling]
            ),
        )
        .select(*ROW_KEY, "number", "label", "value", *ENTITY_KEY)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct `ENTITY_KEY` a unique ``surrogate`` that matches no real identity.

    On a collision, the entity with the smallest key keeps the surrogate and the others retry.
    Surrogates grow by one character every `ATTEMPTS_PER_LENGTH` attempts, so short values cannot
    exhaust the available candidates.
    """
    pending_df = materialize(entities)
    reserved_dfs = [pending_df.select(col("identity").alias("surrogate"))]
    entity_id = concat_ws(" ", *ENTITY_KEY)
    assigned_dfs = []
    for attempt in range(MAX_ATTEMPTS):
        rng = KeyedRandom(key, col("seed"), extra=attempt // ATTEMPTS_PER_LENGTH)
        seeded_df = pending_df.withColumn(
            "seed", keyed_hash(key, entity_id, lit(str(attempt)))
        )
        surrogate = _dispatch_by_pii_type(
            lambda pii_type, rng=rng: pii_type.draw(col("identity"), rng)
        )
        candidates_df = materialize(
            seeded_df.withColumn("surrogate", surrogate).drop("seed")
        )
        claims_df = union_all(
            [
                candidates_df.select("surrogate", entity_id.alias("claimant")),
                *reserved_dfs,
            ]
        )
        owners_df = claims_df.groupBy("surrogate").agg(
            expr("min(coalesce(claimant, '')) AS owner")
        )
        is_accepted = (col("owner") == entity_id) | (col("kind") == GIVEN_NAME.name)
        resolved_df = materialize(
            candidates_df.join(owners_df, "surrogate")
            .withColumn("won", is_accepted)
            .drop("owner")
        )
        assigned_dfs.append(resolved_df.filter("won").drop("won"))
        reserved_dfs.append(assigned_dfs[-1].select("surrogate"))
        pending_df = resolved_df.filter("NOT won").drop("won", "surrogate")
        if pending_df.count() == 0:
            return union_all(assigned_dfs)
    raise RuntimeError(
        f"Some entities found no free surrogate in {MAX_ATTEMPTS} draws."
    )


def pseudonymize_pii(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replace PII throughout each text and list the replaced types, in order, in ``pii_kinds``.

    The result is deterministic for a given corpus and ``key``. The key appears in the query plan,
    so treat the session's logs as secret too. Texts without mentions, including null and empty
    ones, are unchanged and get an empty ``pii_kinds``. Duplicate rows are preserved and rewritten
    identically. IDs may be null or duplicated. Empty input produces empty output.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    text = col(quoted(text_col))
    is_candidate = _may_contain_pii(text)
    candidates_df = materialize(docs.filter(is_candidate))
    clean_df = docs.filter(~is_candidate)
    mentions = SaltedGroups(
        materialize(find_mentions(candidates_df, id_col, text_col)), ENTITY_KEY, ROW_KEY
    )
    surrogate = col("surrogate")
    value = col("value")
    formatted_surrogates = {
        Normalization.EXACT: surrogate,
        Normalization.ANY_CASE: copy_case(surrogate, value),
        Normalization.ANY_SEPARATORS: _interleave(
            split(value, r"\w"), split_chars(surrogate)
        ),
    }
    replacement = concat(
        "label",
        _dispatch_by_pii_type(lambda pii_type: formatted_surrogates[pii_type.spelling]),
    ).alias("shown")
    edits_col = unique_column_name(docs, "edits")
    edits_df = (
        mentions.join(assign_surrogates(mentions.summarize({}), key))
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(collect_set(struct("number", "kind", replacement))).alias(
                edits_col
            )
        )
    )
    row_edits = col(edits_col)
    rewritten_text = _interleave(
        split(text, _mention_pattern(text)), row_edits["shown"]
    )
    output_columns = {
        text_col: when(row_edits.isNull(), text).otherwise(rewritten_text),
        "pii_kinds": coalesce(row_edits["kind"], array()),
    }
    joined_df = join_results(candidates_df, row_key(id_col, text_col), edits_df)
    return union_all([joined_df, clean_df]).withColumns(output_columns).drop(edits_col)
