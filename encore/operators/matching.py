"""Matching plays to catalogue rows.

Both rules are left joins: an unmatched play keeps NULL song and artist ids,
and a play matching n catalogue rows yields n rows (no best match is picked).
The equality parts become hash/sort-merge join keys, so neither rule plans as
a nested loop; which side is broadcast is left to the optimizer and adaptive
execution, since a catalogue can be large. Hot songs skew the join keys;
adaptive skew-join splitting handles that on the play side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.numbers import abs_difference
from encore.functions.text import normalize_text

PLAY_KEYS = ("song", "artist", "length")
CATALOGUE_KEYS = ("title", "artist_name", "duration")
CATALOGUE_IDS = ("song_id", "artist_id")


def match_exact(plays: DataFrame, catalogue: DataFrame, play_keys=PLAY_KEYS,
                catalogue_keys=CATALOGUE_KEYS, carry=CATALOGUE_IDS) -> DataFrame:
    """Left-join plays to every catalogue row with equal key values.

    Text compares case-sensitively and NULL never matches. ``carry`` columns
    of the catalogue are added to each play row.
    """
    right = catalogue.select(*[F.col(c).alias(f"_mk{i}") for i, c in enumerate(catalogue_keys)],
                             *carry)
    cond = [F.col(p) == F.col(f"_mk{i}") for i, p in enumerate(play_keys)]
    joined = plays.join(right, cond, "left")
    return joined.drop(*[f"_mk{i}" for i in range(len(catalogue_keys))])


def match_tolerant(plays: DataFrame, catalogue: DataFrame, text_pairs=(("song", "title"), ("artist", "artist_name")),
                   number_pair=("length", "duration"), tolerance=2, carry=CATALOGUE_IDS) -> DataFrame:
    """Left-join plays to catalogue rows with equal normalised text and close numbers.

    Text is compared lower-cased with outer spaces (not tabs) trimmed; the
    numbers must differ by strictly less than ``tolerance``, NULL counting as 0.
    """
    p_num, c_num = number_pair
    left = plays.select("*", *[normalize_text(p).alias(f"_pt{i}") for i, (p, _) in enumerate(text_pairs)])
    right = catalogue.select(*[normalize_text(c).alias(f"_ct{i}") for i, (_, c) in enumerate(text_pairs)],
                             F.coalesce(F.col(c_num), F.lit(0)).alias("_cn"), *carry)
    cond = [F.col(f"_pt{i}") == F.col(f"_ct{i}") for i in range(len(text_pairs))]
    cond.append(abs_difference(p_num, "_cn") < F.lit(tolerance))
    joined = left.join(right, cond, "left")
    helpers = [f"_pt{i}" for i in range(len(text_pairs))] + [f"_ct{i}" for i in range(len(text_pairs))]
    return joined.drop(*helpers, "_cn")
