"""Probabilistic record linkage for activity with an unknown email, trained on linked activity.

An *alias* is an (email, booker name) pair. Its *blocking keys* (the `clue` column) are its name,
each email token, and its name combined with a term, an email token or the email domain. A key that
matches exactly one member makes that member a candidate, so two common attributes can identify a
member when neither does alone. An alias has at most one candidate per key, and a shared name never
fans out into candidate pairs.

Each linked alias is used for training twice. First only its email is masked in the roster, to
simulate a member who changed email. Then its member is masked, to simulate a guest, which gives
the model negative examples of coincidental matches.

Blocking keys far outnumber aliases and members, so their rows carry only numeric IDs for the alias,
member and member email. String columns are joined back after candidate generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cohortmart.functions.terms import term_at, term_ordinal, term_sort_key
from cohortmart.functions.text import blank_to_null
from cohortmart.mart.identity import get_member_emails
from cohortmart.mart.members import MEMBER_EMAILS
from cohortmart.models.logistic import predict_probability
from cohortmart.operators.joins import lookup_join
from cohortmart.operators.picks import top_row
from cohortmart.operators.sets import union_all
from cohortmart.operators.sieve import BloomFilter
from cohortmart.sources.scratch import materialize, materialize_with_metrics

ALIAS_KEY = ["email", "name"]
BLOCKING_KEY = ["clue", "kind"]
ADDRESS, NAME, NAME_IN_TERM, NAME_AND_WORD, NAME_AND_DOMAIN = range(5)
# A member's email IDs start at the member's numeric ID and increase in match rank order.
EMAILS_PER_MEMBER = len(MEMBER_EMAILS)
# A personal number or code is often appended to a name, so token suffixes are blocking keys too.
SUFFIX_LENGTH = 6
# Strings beyond this edit distance are all treated as equally different.
MAX_EDIT_DISTANCE = 2
FEATURES = (
    "words",
    "by_name",
    "by_name_in_term",
    "by_name_and_word",
    "by_name_and_domain",
    "name_edits",
    "address_edits",
    "terms_off",
)


def link_unmatched_by_name(
    members: DataFrame, activity: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return unlinked facts that have a likely match, with the suggested member and `confidence`.

    These are suggestions for staff to confirm; the fact table is not changed.
    """
    is_linked = isnotnull("student_id")
    records = materialize(
        activity.filter(col("booker_email_norm") != "").select(
            *[
                when(~is_linked, col(name)).alias(name)
                for name in ("event_key", "booker_name")
            ],
            term_ordinal(term_at(col("event_at"))).alias("term"),
            "student_id",
            col("booker_email_norm").alias("email"),
            _name_key("booker_name").alias("name"),
        )
    )
    profiles = materialize(_build_member_profiles(members))
    aliases = materialize(_build_aliases(records, profiles))
    pairs = materialize(
        _build_candidate_features(
            materialize(_generate_candidates(aliases, profiles)), aliases, profiles
        )
    )
    train_df = pairs.filter(isnotnull("correct"))
    scored = predict_probability(
        pairs.filter(isnotnull("email")), train_df, "correct", FEATURES
    )
    best_matches = top_row(scored, ALIAS_KEY, [desc("probability"), "contact_id"])
    links = _with_confidence(
        best_matches, unknown_aliases=aliases.filter(~is_linked).count()
    )
    confident_links = links.filter(col("confidence") >= min_confidence)
    alias_hash = xxhash64(*ALIAS_KEY)
    unlinked = BloomFilter(confident_links.select(alias_hash)).passing(
        records.filter(~is_linked), alias_hash
    )
    return lookup_join(unlinked, confident_links, ALIAS_KEY, "inner").select(
        "event_key", "email", "booker_name", "contact_id", "confidence"
    )


def _build_aliases(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each alias with a numeric ID, its linked member (if any) and its active term range.

    `own_address` and `own_member` are the email and member IDs to mask, or null if not in the roster.
    """
    aliases = records.groupBy(*ALIAS_KEY, "student_id").agg(
        F.min("term").alias("from_term"), F.max("term").alias("to_term")
    )
    roster_emails = (
        _explode_member_emails(profiles)
        .groupBy("email")
        .agg(count("*").alias("claimants"), F.min("address").alias("own_address"))
    )
    joined = lookup_join(aliases, roster_emails, "email", sample_from=records)
    # Exclude emails shared by several members, since their link does not identify the actual user.
    unambiguous = joined.filter(zeroifnull("claimants") <= 1).drop("claimants")
    member_ids = profiles.select("contact_id", "member").toDF(
        "student_id", "own_member"
    )
    with_member_ids = lookup_join(
        unambiguous, member_ids, "student_id", sample_from=records
    )
    return with_member_ids.withColumn("alias", monotonically_increasing_id())


def _build_member_profiles(members: DataFrame) -> DataFrame:
    """Return each member's numeric ID, emails, name and term range in the format aliases use."""
    return members.select(
        "contact_id",
        (monotonically_increasing_id() * EMAILS_PER_MEMBER).alias("member"),
        *MEMBER_EMAILS,
        _name_key("full_name").alias("name"),
        term_ordinal(term_sort_key(col("first_term"))).alias("from_term"),
        term_ordinal(term_sort_key(col("last_term"))).alias("to_term"),
    )


def _explode_member_emails(profiles: DataFrame) -> DataFrame:
    """Return one row per member email, with its numeric ID in `address`."""
    member_emails = get_member_emails(profiles, "member", "name")
    return member_emails.withColumn("address", col("member") + col("match_rank") - 1)


def _with_confidence(matches: DataFrame, unknown_aliases: int) -> DataFrame:
    """Add `confidence`, correcting the 50% guest prior in training to the estimated guest share."""
    probability = col("probability")
    matches = matches.select(*ALIAS_KEY, "contact_id", probability)
    matches, expected_members = materialize_with_metrics(
        matches, zeroifnull(F.sum(probability))
    )
    member_prior = (expected_members + 1) / (unknown_aliases + 2)
    member_weight = probability * member_prior
    guest_weight = (1 - probability) * (1 - member_prior)
    return matches.withColumn(
        "confidence", member_weight / (member_weight + guest_weight)
    )


def _name_key(name_col: str) -> Column:
    """Normalize a name to its sorted, lowercase alphabetic tokens, or '' if it is missing."""
    tokens = regexp_extract_all(lower(name_col), lit(r"\p{L}+"), 0)
    return concat_ws(" ", sort_array(tokens))


def _build_blocking_keys(names_df: DataFrame, emails_df: DataFrame) -> DataFrame:
    """Return one row per blocking key: email-based keys from `emails_df`, others from `names_df`."""

    def build_key(kind: int, *parts: Column) -> Column:
        return struct(xxhash64(*parts).alias("clue"), lit(kind).alias("kind"))

    def build_pair_keys(kind: int, base: Column, values: Column) -> Column:
        return transform(values, lambda value: build_key(kind, base, value))

    name = col("name")
    local_part = substring_index("email", "@", 1)
    domain = concat(lit("@"), substring_index("email", "@", -1))
    terms = coalesce(sequence("from_term", "to_term"), array())
    words = regexp_extract_all(local_part, lit(r"[\p{L}\p{N}]+"), 0)
    tokens = array_union(
        words, transform(words, lambda w: right(w, lit(SUFFIX_LENGTH)))
    )
    name_keys = array_append(
        build_pair_keys(NAME_IN_TERM, name, terms), build_key(NAME, name)
    )
    # Skip tokens contained in the name, since combining them with it adds no information.
    name_token_keys = build_pair_keys(
        NAME_AND_WORD, name, F.filter(tokens, lambda token: ~name.contains(token))
    )
    name_email_keys = when(
        name != "",
        array_append(name_token_keys, build_key(NAME_AND_DOMAIN, name, domain)),
    )
    token_keys = transform(tokens, lambda token: build_key(ADDRESS, token))
    email_keys = concat(token_keys, name_email_keys.otherwise(array()))
    name_key_rows = names_df.filter(name != "").select("*", inline(name_keys))
    return union_all(
        [name_key_rows, emails_df.select("*", inline(email_keys))], fill_missing=True
    )


def _generate_candidates(aliases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return members uniquely matched by each alias's blocking keys, with features per key kind."""
    sole_email_id = when(F.min("address") == F.max("address"), F.min("address"))
    # Encode each key's owner as one integer: 2 * email ID if a single email produces the key,
    # otherwise 2 * member ID + 1. Integers can be aggregated without sorting the keys.
    encoded_owner = coalesce(2 * sole_email_id, 2 * col("member") + 1)
    # Keep keys with two owners, since they become unique when one owner is masked.
    blocking_index = materialize(
        _build_blocking_keys(profiles, _explode_member_emails(profiles))
        .groupBy(*BLOCKING_KEY, "member")
        .agg(encoded_owner.alias("holder"))
        .groupBy(BLOCKING_KEY)
        .agg(
            count("*").alias("count"),
            F.min("holder").alias("a"),
            F.max("holder").alias("b"),
        )
        .filter(col("count") <= 2)
        .select(*BLOCKING_KEY, "a", nullif("b", "a").alias("b"))
    )

    def decode_member_id(candidate: Column) -> Column:
        email_id = shiftright(candidate, 1)
        return email_id - email_id % EMAILS_PER_MEMBER

    def is_unmasked(candidate: Column) -> Column:
        is_masked_member = col("as_guest") & decode_member_id(candidate).eqNullSafe(
            col("own_member")
        )
        is_masked_email = candidate.eqNullSafe(2 * col("own_address"))
        return candidate.isNotNull() & ~is_masked_member & ~is_masked_email

    alias_blocking_keys = _build_blocking_keys(aliases, aliases).select(
        *BLOCKING_KEY,
        "alias",
        "own_address",
        "own_member",
        isnotnull("student_id").alias("linked"),
    )
    guest_flags = when(col("linked"), lit([False, True])).otherwise(lit([False]))
    kind = col("kind")
    return (
        lookup_join(alias_blocking_keys, blocking_index, BLOCKING_KEY, "inner")
        .withColumn("as_guest", explode(guest_flags))
        .withColumn("holders", F.filter(array("a", "b"), is_unmasked))
        .filter(size("holders") == 1)
        .groupBy(
            "alias", "as_guest", decode_member_id(col("holders")[0]).alias("member")
        )
        .agg(
            log1p(count_if(kind == ADDRESS)).alias("words"),
            bool_or(kind == NAME).alias("by_name"),
            bool_or(kind == NAME_IN_TERM).alias("by_name_in_term"),
            bool_or(kind == NAME_AND_WORD).alias("by_name_and_word"),
            bool_or(kind == NAME_AND_DOMAIN).alias("by_name_and_domain"),
        )
    )


def _capped_edit_distance(a: Column, b: Column) -> Column:
    """Return the Levenshtein distance between two strings, capped at `MAX_EDIT_DISTANCE + 1`."""
    distance = levenshtein(a, b, MAX_EDIT_DISTANCE)
    return when(distance < 0, MAX_EDIT_DISTANCE + 1).otherwise(distance)


def _build_candidate_features(
    candidates: DataFrame, aliases: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build features for each candidate pair, including name, email and term distances.

    Linked aliases get the `correct` label; unlinked ones keep the alias key and `contact_id`.
    """
    profile_structs = profiles.select("member", struct("*").alias("nominee"))
    member, email = col("nominee"), col("email")
    email_distances = [
        _capped_edit_distance(email, nullif(member[name], email))
        for name in MEMBER_EMAILS
    ]
    name_distance = _capped_edit_distance(
        blank_to_null("name"), blank_to_null(member["name"])
    )
    terms_before = member["from_term"] - col("from_term")
    terms_after = col("to_term") - member["to_term"]
    comparison_cols = {
        "contact_id": member["contact_id"],
        "correct": (member["contact_id"] == col("student_id")).cast("int"),
        "name_edits": name_distance.cast("string"),
        "address_edits": least(*email_distances).cast("string"),
        "terms_off": log1p(greatest(terms_before, terms_after, lit(0))),
    }
    with_aliases = lookup_join(
        candidates, aliases.drop("own_address", "own_member"), "alias"
    )
    pairs = lookup_join(
        with_aliases, profile_structs, "member", sample_from=candidates
    ).withColumns(comparison_cols)
    is_unlinked = isnull("student_id")
    id_cols = [
        when(is_unlinked, col(name)).alias(name) for name in (*ALIAS_KEY, "contact_id")
    ]
    return pairs.select(*id_cols, "correct", *FEATURES)
