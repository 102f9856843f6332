"""Pseudonymize personal data (PII) with realistic surrogates, entirely in Spark SQL.

Regexes detect email, street and network addresses; phone, card, bank account and social security numbers;
credentials; and person names. Surrogates preserve the entity kind, script and format, and have valid
check digits. Known given names map to others of the same gender, and other names keep their gendered
suffix. Surrogates are derived from a secret key and cannot be reversed by brute force without it.

Within a corpus, normalized values map one-to-one to surrogates, regardless of how they are formatted.
Except for common given names, surrogates never collide with real values in the corpus.
A name is detected only in documents where a title or a known given name introduces it.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.functions.rows import unique_column_name
from quaymart.llm.columns import sanitize_text
from quaymart.llm.entity_kinds import (
    SurrogateSampler,
    dispatch_by_kind,
    interleave,
    extract_person_names,
    classify_mention,
    build_mention_pattern,
)
from quaymart.llm.person_names import build_given_name_mapping
from quaymart.operators.lookups import salted_lookup
from quaymart.operators.sets import union_all
from quaymart.sources.scratch import discard, materialize, materialize_with_metrics

MAX_ATTEMPTS = 40

# After this many attempts, assume the format's value space is nearly exhausted; each retry may add a character.
_FORMAT_PRESERVING_ATTEMPTS = 4


def replace_personal_data(
    documents: DataFrame, key: str, count_column: str = "n_replaced"
) -> DataFrame:
    """Replace PII throughout each `text` with surrogates and add the number of replaced mentions.

    Texts are scanned for mentions once, and only those with a match are shuffled. All rows are preserved,
    including duplicates and rows with null ids. An existing `count_column` is overwritten. Texts without PII,
    including null and empty ones, are unchanged. The original texts remain in the shared scratch directory
    until the application ends, and query plans contain a digest that can be used in place of the key.
    """
    row_id_col, names_col, mentions_col, replacements_col = (
        unique_column_name(documents, name)
        for name in ("row", "names", "mentions", "written")
    )
    with_names = documents.withColumns(
        {
            row_id_col: F.monotonically_increasing_id(),
            names_col: extract_person_names(sanitize_text("text")),
        }
    )
    pattern = build_mention_pattern(F.col(names_col))
    annotated = materialize(
        with_names.withColumn(
            mentions_col, F.regexp_extract_all(sanitize_text("text"), pattern, 0)
        )
    )

    mentions = annotated.select(
        F.col(row_id_col).alias("row"),
        F.posexplode(mentions_col).alias("place", "mention"),
    )
    mentions = mentions.withColumn("kind", classify_mention(F.col("mention")))
    mentions = materialize(
        mentions.withColumn(
            "value",
            dispatch_by_kind(F.col("kind"), lambda kind: kind.value(F.col("mention"))),
        )
    )
    entities = mentions.filter(F.isnotnull("value")).select("kind", "value").distinct()
    with_surrogates = salted_lookup(
        mentions, assign_surrogates(entities, key), ["kind", "value"], "row"
    )

    formatted = dispatch_by_kind(
        F.col("kind"),
        lambda kind: kind.write(F.col("mention"), F.col("value"), F.col("surrogate")),
    )
    replacement = (
        F.when(F.isnotnull("surrogate"), formatted)
        .otherwise(F.col("mention"))
        .alias("text")
    )
    replacements_by_row = with_surrogates.groupBy(F.col("row").alias(row_id_col)).agg(
        F.struct(
            F.sort_array(F.collect_list(F.struct("place", replacement))).text.alias(
                "texts"
            ),
            F.count("surrogate").alias("replaced"),
        ).alias(replacements_col)
    )
    text = interleave(
        F.split(sanitize_text("text"), pattern), F.col(replacements_col).texts
    )
    updated = annotated.filter(F.size(mentions_col) > 0).join(
        replacements_by_row, row_id_col
    )
    updated = updated.withColumns(
        {"text": text, count_column: F.col(replacements_col).replaced}
    ).drop(replacements_col)
    unchanged = annotated.filter(F.size(mentions_col) == 0).withColumn(
        count_column, F.lit(0).cast("bigint")
    )
    return unchanged.unionByName(updated).drop(row_id_col, names_col, mentions_col)


def assign_surrogates(
    entities: DataFrame, key: str, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Assign a `surrogate` to each distinct `(kind, value)`, checking for collisions with surrogates and real values.

    If several values generate the same surrogate, it is assigned to the smallest and the others are retried.
    A value's surrogate therefore depends on the rest of the corpus only after a collision.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    name_mapping = build_given_name_mapping(key)
    given_names = entities.sparkSession.range(1).select(
        F.lit("name").alias("kind"),
        F.explode(
            F.str_to_map(F.lit(",".join(map(":".join, name_mapping.items()))))
        ).alias("value", "surrogate"),
    )
    pending, metrics = materialize_with_metrics(
        entities.join(F.broadcast(given_names), ["kind", "value"], "left_anti"),
        rows=F.count("*"),
    )
    real_values = pending.selectExpr("kind", "value AS surrogate")
    assignments = [given_names]
    remaining = metrics["rows"]
    intermediates = []
    for attempt in range(max_attempts):
        intermediates.append(pending)
        candidates = pending.withColumn("surrogate", _propose_surrogate(key, attempt))
        reserved = union_all([real_values, *assignments]).drop("value")
        by_surrogate = union_all([candidates, reserved]).groupBy("kind", "surrogate")
        resolved = by_surrogate.agg(
            F.min("value").alias("value"),
            F.bool_or(F.isnull("value")).alias("is_taken"),
        )
        accepted, metrics = materialize_with_metrics(
            resolved.filter("NOT is_taken").drop("is_taken"), rows=F.count("*")
        )
        assignments.append(accepted)
        remaining -= metrics["rows"]
        if not remaining:
            discard(*intermediates)
            return union_all(assignments)
        pending = materialize(pending.join(accepted, ["kind", "value"], "left_anti"))
    raise RuntimeError(
        f"{remaining} values have no free surrogate after {max_attempts} attempts"
    )


def _propose_surrogate(key: str, attempt: int) -> Column:
    secret = F.lit(sha256(f"{attempt}:{key}".encode()).hexdigest())
    seed = F.sha2(F.concat_ws(":", secret, "kind", "value", secret), 256)
    sampler = SurrogateSampler(
        seed, F.lit(max(attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS, 0))
    )
    return dispatch_by_kind(
        F.col("kind"), lambda kind: kind.imitate(F.col("value"), sampler)
    )
