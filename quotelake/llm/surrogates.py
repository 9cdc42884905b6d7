"""Pseudonymise personal data with synthetic values of the same kind, using only DataFrame operations.

Every mention of an entity gets the same surrogate. Surrogates are unique per entity and never collide with a
real entity in the corpus. They are derived from a secret key, without which they reveal only the format of
the original value. ``entities`` defines what is detected and how surrogates are formatted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    every,
    explode,
    inline,
    isnotnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from quotelake.llm import entities, person_names
from quotelake.llm.columns import join_lookup, unique_column_name
from quotelake.sources.scratch import materialize

# After this many consecutive collisions, an entity's surrogate grows by one character or syllable (its slack).
ATTEMPTS_PER_SLACK = 3
MAX_ATTEMPTS = 60


def replace_entities(
    docs: DataFrame, key: str, count_as: str | None = None
) -> DataFrame:
    """Replace entity mentions in ``text`` with surrogates. ``count_as`` names an optional replacement count column.

    Texts with no mentions, including null and empty ones, are returned unchanged and are never shuffled.
    Ids are ignored: identical texts share their mentions and get identical results, and duplicate rows are kept.
    Texts are scanned in full regardless of length. Empty input returns no rows, and other columns pass through.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    text = col("text")
    count_col = count_as or unique_column_name(docs, "replaced")
    matched = materialize(docs.filter(entities.has_mentions(text)))
    mentions = find_mentions(matched)
    surrogates = assign_surrogates(mentions, infer_name_templates(matched), key)

    value = col("value")
    formatted = entities.dispatch_by_kind(
        col("kind"), lambda kind: kind.format.apply(value, col("surrogate"))
    )
    rewritten = concat(left("mention", length("mention") - length(value)), formatted)
    replacement = struct("place", coalesce(rewritten, "mention").alias("text"))
    edits = (
        mentions.join(surrogates, ["kind", "identity"], "left")
        .groupBy("digest")
        .agg(
            sort_array(collect_list(replacement))["text"].alias("texts"),
            count("surrogate").alias("count"),
        )
    )

    def apply_edit(edit: Column) -> dict[str, Column]:
        gaps = split(text, entities.mention_pattern(text))
        parts = zip_with(
            gaps, edit["texts"], lambda gap, mention: concat_ws("", gap, mention)
        )
        return {"text": array_join(parts, ""), count_col: edit["count"]}

    unmatched = docs.filter(~entities.has_mentions(text)).withColumn(
        count_col, lit(0).cast("long")
    )
    replaced = unmatched.union(
        join_lookup(
            matched, materialize(edits), {"digest": sha2(text, 256)}, apply_edit
        )
    )
    return replaced if count_as else replaced.drop(count_col)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Extract each distinct text's mentions by ``digest`` and ``place``, parsed with ``entities.parse_mention``."""
    text = col("text")
    matches = posexplode(
        regexp_extract_all(text, entities.mention_pattern(text), 0)
    ).alias("place", "mention")
    mentions = (
        docs.select(sha2(text, 256).alias("digest"), text)
        .select("digest", matches)
        .distinct()
    )
    return materialize(
        mentions.select("*", inline(array(entities.parse_mention(col("mention")))))
    )


def infer_name_templates(docs: DataFrame) -> DataFrame:
    """Map each given name that follows a title to a known name (``model``) of its titles' majority gender."""
    female_names, male_names = (
        transform(
            person_names.extract_titled_given_names(titles, col("text")),
            entities.PROPER_NOUN.strip,
        )
        for titles in (person_names.FEMALE_TITLES, person_names.MALE_TITLES)
    )
    names = docs.select(
        explode(create_map(lit(1), female_names, lit(-1), male_names)).alias(
            "vote", "names"
        )
    )
    votes = names.select(
        lit("name").alias("kind"), explode("names").alias("identity"), "vote"
    )
    template = person_names.resolve_known_name(col("identity"), F.sum("vote") >= 0)
    return votes.groupBy("kind", "identity").agg(template.alias("model"))


def assign_surrogates(mentions: DataFrame, templates: DataFrame, key: str) -> DataFrame:
    """Assign each ``kind`` and ``identity`` a unique ``surrogate`` that doesn't collide with any real identity.

    On each attempt, every unassigned entity derives a candidate from the key and the attempt number. The candidate
    is accepted unless it is in use or a smaller identity has the same one. Few entities need a second attempt.
    A surrogate takes its format from the entity's row in ``templates``, falling back to the entity itself.
    """
    # This digest appears in query plans and can be used like the key to verify guesses, so keep event logs private.
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    identities = mentions.filter(col("kind").isNotNull()).select("kind", "identity")
    pending = identities.distinct().join(
        materialize(templates), ["kind", "identity"], "left"
    )
    pending = pending.withColumn("model", coalesce("model", "identity"))
    assigned = identities.withColumn("surrogate", col("identity")).limit(0)
    for attempt in range(MAX_ATTEMPTS):
        seed = sha2(
            concat_ws("\n", lit(f"{key_digest} {attempt}"), "kind", "identity"), 256
        )
        candidates = pending.withColumn("seed", seed).select(
            "kind", "identity", _generate_surrogate(attempt // ATTEMPTS_PER_SLACK)
        )
        reserved = identities.withColumnRenamed("identity", "surrogate").union(
            assigned.select("kind", "surrogate")
        )
        grouped = candidates.unionByName(reserved, allowMissingColumns=True).groupBy(
            "kind", "surrogate"
        )
        resolved = grouped.agg(
            F.min("identity").alias("identity"),
            every(isnotnull("identity")).alias("is_free"),
        )
        accepted = materialize(
            resolved.filter("is_free").select("kind", "identity", "surrogate")
        )
        assigned = assigned.union(accepted)
        pending = materialize(pending.join(accepted, ["kind", "identity"], "anti"))
        if pending.isEmpty():
            return assigned
    raise RuntimeError(
        f"No free surrogate is left for some entities of the kind {pending.first().kind}."
    )


def _generate_surrogate(slack: int) -> Column:
    surrogate = entities.dispatch_by_kind(
        col("kind"), lambda kind: kind.invent(col("model"), col("seed"), slack)
    )
    return surrogate.alias("surrogate")
