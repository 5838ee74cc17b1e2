"""Which customer profiles belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from basketry.operators.components import connected_components
from basketry.session import cut_lineage


def _plain(text: str) -> Column:
    """Text without differences in letter case and white space; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))), F.lit(""))


def _one_edit_keys(name: str) -> Column:
    """Keys of which two names share one exactly if at most one character differs.

    A replaced character leaves equal rests around the same ``spot``.  An added
    one leaves the whole shorter name when it is cut from the longer one (spot 0).
    """
    n = F.col(name)
    spots = F.sequence(F.lit(1), F.char_length(n))
    rest = lambda i: F.concat(F.substring(n, F.lit(1), i - 1), F.substring(n, i + 1, F.char_length(n)))
    key = lambda spot, text, whole: F.struct(spot.alias("spot"), text.alias("rest"), F.lit(whole).alias("whole"))
    return F.concat(F.transform(spots, lambda i: key(i, rest(i), True)),
                    F.transform(spots, lambda i: key(F.lit(0), rest(i), False)),
                    F.array(key(F.lit(0), n, True)))


def duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """``profiles`` with ``person_id``, the smallest customer_id of the same person.

    Two profiles are one person's if their names differ by one character at most and they
    share an e-mail address, or both city and postcode.  Letter case and spaces don't
    count.  Profiles linked through others belong together too; those without
    a name, or with neither e-mail nor full address, stand alone.

    No two profiles are compared: each is linked with the smallest id under each
    key they share, so a contact that very many profiles give makes no more links than others.
    """
    home = F.concat(F.lit("home "), _plain("address.postcode"), F.lit(" "), _plain("address.city"))
    contacts = F.array(F.concat(F.lit("mail "), _plain("email")), home)
    people = profiles.select("customer_id", _plain("full_name").alias("name"), F.explode(contacts).alias("contact"))
    people = people.where("name is not null and contact is not null")
    # Most contacts belong to one profile only, which needs no keys then.
    shared = people.groupBy("contact").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keys = cut_lineage(people.join(shared, "contact", "left_semi").select("customer_id", "contact", F.inline(_one_edit_keys("name"))))
    by = ["contact", "spot", "rest"]
    first = keys.groupBy(*by).agg(F.min(F.when(F.col("whole"), F.col("customer_id"))).alias("first"), F.count(F.lit(1)).alias("n"))
    links = keys.join(first.where("n > 1 and first is not null"), by).select(F.col("first").alias("a"), F.col("customer_id").alias("b"))
    person = connected_components(links).select(F.col("node").alias("customer_id"), F.col("component").alias("__person"))
    return profiles.join(person, "customer_id", "left").select(
        *profiles.columns, F.coalesce("__person", "customer_id").alias("person_id"))
