"""Detect probable duplicate accounts that have different IDs and emails.

Matches are scored as in Fellegi-Sunter record linkage: each matching attribute multiplies the odds
by its likelihood ratio. Rare names carry more weight than common ones, so a placeholder name shared
by thousands of accounts links none of them.

Blocking avoids an all-pairs comparison. Each account is compared only with the lowest-ID account
that has the same or a similar name and the same attribute value, so the cost scales linearly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.names import mailbox_ending, name_words
from tillbook.functions.text import UNKNOWN, normalize_text
from tillbook.models.linear import sigmoid
from tillbook.operators.components import shared_key_components
from tillbook.operators.joins import lookup
from tillbook.operators.latest import latest_per_key
from tillbook.operators.parallel import run_concurrently
from tillbook.operators.reshape import records
from tillbook.operators.similarity import find_single_edit_pairs
from tillbook.plans.cleaning import filter_with_customer_id
from tillbook.plans.enrichment import prepare_customers_for_join
from tillbook.sources.scratch import materialize

# Assumed fraction of accounts that duplicate another account.
_DUPLICATE_SHARE = 0.05
# Assumed probabilities that a duplicate has the same name, one specific misspelling of it, or a
# matching attribute.
_SAME_NAME_PROBABILITY = 0.8
_MISSPELLING_PROBABILITY = 0.0005
_ATTRIBUTE_MATCH_PROBABILITIES = {"region": 0.8, "mailbox": 0.2, "nothing": 0.2}
# A name with more accounts than this is assumed to belong to several people.
_ACCOUNTS_PER_PERSON = 5
# Pseudocount for a word that appears in no other name.
_UNSEEN_WORD_FREQUENCY = 0.002


def find_probable_duplicates(
    versions: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return each probable duplicate account with its best match among accounts with lower IDs.

    ``versions`` are standardised customer rows; all versions of an account are used. The result has
    ``customer_id``, ``duplicate_of``, both names, ``name_match`` (``same`` or ``similar``),
    ``also_agrees`` (the other matching attribute) and ``probability``. Pairs already connected
    through shared email addresses are excluded.
    """
    profiles = (
        prepare_customers_for_join(filter_with_customer_id(versions))
        .select("customer_id", "name", "email", "is_valid_email", "region")
        .withColumn("words", name_words(F.col("name")))
        .withColumn("name_key", F.unhex(F.md5(F.array_join("words", ""))))
    )
    profiles = materialize(profiles, "profiles")
    emails = profiles.filter("is_valid_email").select("customer_id", "email")
    probable_links, email_groups = run_concurrently(
        versions.sparkSession,
        lambda: _find_probable_links(
            profiles.filter(F.size("words") > 0), min_probability
        ),
        lambda: shared_key_components(emails),
    )
    tiebreakers = [
        "duplicate_of",
        "name",
        "duplicate_name",
        "name_match",
        "also_agrees",
    ]
    cross_group_links = _filter_cross_group_links(probable_links, email_groups)
    return latest_per_key(
        cross_group_links, ["customer_id"], ["probability", *tiebreakers]
    )


def _find_probable_links(
    named_profiles: DataFrame, min_probability: float
) -> DataFrame:
    """Score links to lower-ID accounts and materialize those that meet ``min_probability``."""
    names = named_profiles.groupBy("name_key").agg(
        F.min("words").alias("words"), F.count_distinct("customer_id").alias("accounts")
    )
    names = materialize(names, "names")
    num_accounts = names.agg(F.sum("accounts")).first()[0] or 1

    attributes = materialize(_match_attributes(named_profiles), "clues")
    first_accounts = attributes.groupBy(
        F.col("name_key").alias("other"), "also_agrees", "clue"
    ).agg(F.min(F.struct("customer_id", "name")).alias("first"))
    links = (
        lookup(attributes, _name_matches(names, num_accounts), ["name_key"], "inner")
        .transform(lookup, first_accounts, ["other", "also_agrees", "clue"], "inner")
        .filter(F.col("first.customer_id") < F.col("customer_id"))
        .transform(materialize, "links")
        .transform(
            lookup,
            _attribute_weights(attributes, num_accounts),
            ["also_agrees", "clue"],
        )
    )
    log_odds = (
        math.log(_DUPLICATE_SHARE / num_accounts)
        + F.col("name_weight")
        + F.col("clue_weight")
    )
    name_match = F.when(F.col("name_key") == F.col("other"), "same").otherwise(
        "similar"
    )
    scored_links = links.select(
        "customer_id",
        F.col("first.customer_id").alias("duplicate_of"),
        "name",
        F.col("first.name").alias("duplicate_name"),
        name_match.alias("name_match"),
        "also_agrees",
        F.round(sigmoid(log_odds), 6).alias("probability"),
    )
    return materialize(
        scored_links.filter(F.col("probability") >= min_probability), "likely-links"
    )


def _filter_cross_group_links(links: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        lookup(links, groups.toDF("customer_id", "own_group"), ["customer_id"])
        .transform(lookup, groups.toDF("duplicate_of", "other_group"), ["duplicate_of"])
        .filter(F.coalesce(F.col("own_group") != F.col("other_group"), F.lit(True)))
        .drop("own_group", "other_group")
    )


def _match_attributes(profiles: DataFrame) -> DataFrame:
    """Return each account's match attributes: region, mailbox suffix and a name-only fallback."""
    region = normalize_text(F.col("region"))
    attributes = {
        "region": F.when(region != UNKNOWN.lower(), region),
        "mailbox": mailbox_ending(F.col("email")),
        "nothing": F.lit(""),
    }
    attribute_rows = records(
        {"also_agrees": name, "clue": value} for name, value in attributes.items()
    )
    return (
        profiles.select("customer_id", "name", "name_key", attribute_rows)
        .dropna(subset=["clue"])
        .groupBy("customer_id", "name_key", "also_agrees", "clue")
        .agg(F.min("name").alias("name"))
    )


def _attribute_weights(attributes: DataFrame, num_accounts: int) -> DataFrame:
    """Compute the log-odds weight of each shared attribute value; rarer values weigh more."""
    match_prob = F.coalesce(
        *[
            F.when(F.col("also_agrees") == k, v)
            for k, v in _ATTRIBUTE_MATCH_PROBABILITIES.items()
        ]
    )
    return (
        attributes.groupBy("also_agrees", "clue")
        .count()
        .filter(F.col("count") > 1)
        .select(
            "also_agrees",
            "clue",
            F.log(match_prob * num_accounts / F.col("count")).alias("clue_weight"),
        )
    )


def _name_matches(names: DataFrame, num_accounts: int) -> DataFrame:
    """Pair each ``name_key`` with itself and each similar ``other``, with a log-odds weight."""
    log_probs = materialize(
        _name_log_probabilities(names, num_accounts), "name-chances"
    )
    exact_matches = log_probs.select(
        "name_key",
        F.col("name_key").alias("other"),
        (math.log(_SAME_NAME_PROBABILITY) - F.col("chance")).alias("name_weight"),
    )
    name_strings = names.select("name_key", F.array_join("words", "").alias("letters"))
    fuzzy_matches = (
        find_single_edit_pairs(name_strings, "name_key", "letters")
        .join(log_probs, "name_key")
        .join(log_probs.toDF("other", "other_chance"), "other")
        .select(
            "name_key",
            "other",
            math.log(_MISSPELLING_PROBABILITY) - F.least("chance", "other_chance"),
        )
    )
    return materialize(exact_matches.union(fuzzy_matches), "name-matches")


def _name_log_probabilities(names: DataFrame, num_accounts: int) -> DataFrame:
    """Estimate the log probability (``chance``) that an unrelated account has each name.

    The estimate uses the frequency of each word in other names, unless the observed frequency of
    the full name is higher.
    """
    words = names.select("name_key", "accounts", F.explode("words").alias("word"))
    word_log_prob = F.log((F.col("count") - 1 + _UNSEEN_WORD_FREQUENCY) / num_accounts)
    excess_accounts = F.col("accounts") - _ACCOUNTS_PER_PERSON
    observed_log_prob = F.when(
        excess_accounts > 0, F.log(excess_accounts / num_accounts)
    )
    return (
        lookup(
            words, materialize(words.groupBy("word").count(), "name-words"), ["word"]
        )
        .groupBy("name_key", "accounts")
        .agg(F.greatest(F.sum(word_log_prob), observed_log_prob).alias("chance"))
        .drop("accounts")
    )
