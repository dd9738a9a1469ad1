"""Replacing personal data with keyed surrogates, in built-in functions only.

An entity gets one surrogate in the whole corpus, however it is spelt, so texts still say who did what. Surrogates are
checked against each other and against all real entities, so two people never merge and nobody is given another's
address or number. Only given names are swapped among themselves, within their script and gender.

Texts are read twice. What is shuffled in between is their mentions, and entities are reduced to one row first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm import surrogates
from ledgerwatch.llm.pii_patterns import ANY_MENTION, PII_PATTERNS, WORD_END, WORD_START
from ledgerwatch.llm.staging import with_row_key, materialize_lookup, materialize
from ledgerwatch.session import create_small_table

_ENTITY_KEYS = ["kind", "identity"]
_ATTEMPTS_PER_PASS = 8
_FORMAT_PRESERVING_PASSES = 3
_MAX_PASSES = 24


def replace_personal_data(
    docs: DataFrame, key: str, kinds_column: str | None = "entity_kinds"
) -> DataFrame:
    """All rows and columns, with surrogates in ``text`` and the kind of each mention in ``kinds_column``, if given.

    It finds mail, street and IP addresses, secrets, IBANs, card, social security and phone numbers, and names that
    start with a title or a common given name. Once a document has named someone, each word of the name is also
    replaced where it stands alone or in capitals. The same key and corpus give the same result; keep the key, the
    query plans and the shared folder, in which the mentions are staged, as private as the corpus.

    A text without personal data, null and empty ones included, is returned as it was. Ids play no part, so they may
    be null, and repeated rows get equal results. A column named like ``kinds_column`` is replaced. An empty table
    gives an empty one. Texts of any length are searched whole; where two kinds fit one place, the first listed wins.
    """
    rows = with_row_key(docs)
    parts = materialize(_extract_mention_parts(rows), "mentions")
    assigned = assign_surrogates(parts.select(*_ENTITY_KEYS).distinct(), key)
    assigned = materialize_lookup(
        assigned, "surrogates", 2 * F.octet_length("surrogate")
    )
    edits = _collect_replacements(parts.join(assigned, _ENTITY_KEYS))
    size = (
        F.octet_length("known_names")
        + F.octet_length(F.array_join("replacements", ""))
        + 40 * F.size("kinds")
    )

    # The mentions are cut out by way of a mark that no text can hold, because it is that text's own hash.
    mark = F.concat(F.lit("<"), F.hex("row_key"), F.lit(">"))
    between = F.split(
        F.regexp_replace(
            "row.text", _build_mention_pattern(F.col("known_names")), mark
        ),
        mark,
    )
    text = F.when(F.isnull("kinds"), F.col("row.text")).otherwise(
        surrogates.interleave(between, F.col("replacements"))
    )
    rewritten = F.col("row").withField("text", text)
    if kinds_column:
        rewritten = rewritten.withField(kinds_column, F.coalesce("kinds", F.array()))
    edited = rows.join(materialize_lookup(edits, "edits", size), "row_key", "left")
    return edited.select(rewritten.alias("row")).select("row.*")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add to distinct rows of ``kind`` and ``identity`` a ``surrogate`` that no other entity of the kind has or gets.

    Each pass draws candidates for the entities still without one and discards those that are taken. Of entities
    that drew the same candidate, the smallest gets it. Nearly all are served by their first draw, which depends on
    nothing but the key and the entity.
    """
    swaps = (
        ("name", *pair) for pair in surrogates.build_given_name_mapping(key).items()
    )
    swaps = create_small_table(
        entities.sparkSession,
        swaps,
        dict.fromkeys([*_ENTITY_KEYS, "surrogate"], "string"),
    )
    waiting = materialize(
        entities.join(F.broadcast(swaps), _ENTITY_KEYS, "left_anti"), "entities"
    )
    real = waiting.select("kind", F.col("identity").alias("surrogate"))
    served = swaps
    kind, identity = map(F.col, _ENTITY_KEYS)

    for n_passes in range(_MAX_PASSES):
        last_attempt = n_passes * _ATTEMPTS_PER_PASS
        attempts = F.sequence(
            F.lit(max(last_attempt - _ATTEMPTS_PER_PASS + 1, 0)), F.lit(last_attempt)
        )
        slack = max(n_passes + 1 - _FORMAT_PRESERVING_PASSES, 0)
        won = (
            waiting.withColumn("attempt", F.explode(attempts))
            .withColumn(
                "seed",
                surrogates.keyed_seed(
                    key, kind, F.col("attempt").cast("string"), identity
                ),
            )
            .withColumn(
                "surrogate",
                surrogates.generate_candidate(kind, identity, F.col("seed"), slack),
            )
            .groupBy("kind", "surrogate")
            .agg(F.min(F.struct("attempt", "identity")).alias("claim"))
            .join(
                real.union(served.select("kind", "surrogate")),
                ["kind", "surrogate"],
                "left_anti",
            )
            .groupBy("kind", "claim.identity")
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        outcome = materialize(
            waiting.join(won, _ENTITY_KEYS, "left"), "surrogate-draws"
        )
        served = served.union(outcome.filter("surrogate is not null"))
        waiting = outcome.filter("surrogate is null").select(*_ENTITY_KEYS)
        if waiting.count() == 0:
            return served
    raise RuntimeError(
        f"There are too few unused values of the kind {waiting.first().kind} to replace all in use."
    )


def _build_mention_pattern(known_names: Column) -> Column:
    """Any mention, or one of a document's ``known_names``, which is a list of words that each follow a bar.

    That list may be long, so it is tried at capital letters only. It follows an alternative that never matches.
    """
    opening = rf"{WORD_START}(?:{ANY_MENTION}|(?=\p{{Lu}})(?:(?!)"
    return F.concat(F.lit(opening), known_names, F.lit(f")){WORD_END}"))


def _extract_mention_parts(rows: DataFrame) -> DataFrame:
    """One row per ``value`` to replace, with its entity, its place in the document and the ``lead`` that stays.

    Only a document's first mention carries its ``known_names``, so a long list of people takes linear space.
    """

    def find(known_names: Column) -> Column:
        return F.regexp_extract_all("row.text", _build_mention_pattern(known_names), 0)

    def cut(mention: Column, kind: Column, group: int) -> Column:
        cuts = (
            F.when(
                kind == each.name,
                F.regexp_extract_all(mention, F.lit(each.parts), group),
            )
            for each in PII_PATTERNS
        )
        return F.coalesce(*cuts)

    names = F.filter("found", lambda mention: _classify_mention(mention) == "name")
    words = F.array_distinct(
        F.flatten(F.transform(names, lambda name: cut(name, F.lit("name"), 2)))
    )
    bars = F.transform(
        words,
        lambda word: F.when(
            F.length(word) > 1, F.concat_ws("|", F.lit(""), word, F.upper(word))
        ),
    )
    mentions = F.when(F.col("known_names") == "", F.col("found")).otherwise(
        find(F.col("known_names"))
    )
    mention, kind = F.col("mention"), F.col("kind")
    # An outer explode and a later filter keep the optimiser from searching each text once more, to see if it is empty.
    return (
        rows.withColumn("found", find(F.lit("")))
        .withColumn("known_names", F.array_join(bars, ""))
        .select(
            "row_key",
            "known_names",
            F.posexplode_outer(mentions).alias("ordinal", "mention"),
        )
        .filter("mention is not null")
        .withColumn("known_names", F.when(F.col("ordinal") == 0, F.col("known_names")))
        .withColumn("kind", _classify_mention(mention))
        .withColumn("leads", cut(mention, kind, 1))
        .select("*", F.posexplode(cut(mention, kind, 2)).alias("part", "value"))
        .withColumns(
            {
                "lead": F.expr("leads[part]"),
                "identity": surrogates.normalize_identity(kind, F.col("value")),
            }
        )
        .drop("mention", "leads")
    )


def _classify_mention(mention: Column) -> Column:
    """The kind of a mention that was cut out of its text. A quoted secret has left its closing quote there."""
    closed = F.concat(mention, F.lit('"'))
    fits = (
        F.when(closed.rlike(f'^(?:{kind.mention})"$'), kind.name)
        for kind in PII_PATTERNS
        if kind.name != "name"
    )
    return F.coalesce(*fits, F.lit("name"))


def _collect_replacements(parts: DataFrame) -> DataFrame:
    """For each document with mentions, their ``replacements`` and ``kinds`` in text order."""
    written = F.concat(
        "lead",
        surrogates.match_format(F.col("kind"), F.col("surrogate"), F.col("value")),
    )
    in_mention = F.sort_array(F.collect_set(F.struct("part", "written")))["written"]
    in_document = F.sort_array(
        F.collect_list(F.struct("ordinal", "kind", "replacement"))
    )
    known_names = F.max("known_names").alias("known_names")
    return (
        parts.select(
            "row_key",
            "known_names",
            "ordinal",
            "kind",
            "part",
            written.alias("written"),
        )
        .groupBy("row_key", "ordinal", "kind")
        .agg(known_names, F.array_join(in_mention, "").alias("replacement"))
        .groupBy("row_key")
        .agg(
            known_names,
            in_document["replacement"].alias("replacements"),
            in_document["kind"].alias("kinds"),
        )
    )
