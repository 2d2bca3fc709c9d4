"""Reproducible random draws as column expressions.

Every draw is a 63-bit hash of (seed, tag, row id), with a different tag per
column. It depends only on those values, never on partitioning, task order or
executor count, so the same arguments give the same rows on any cluster
layout; ``rand(seed)`` would not. All arithmetic stays in integers and runs
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from listwise.functions.dates import plus_seconds, seconds_between

_MASK63 = 0x7FFFFFFFFFFFFFFF

# Invented syllables; names built from them are not real names or words.
SYLLABLES = ("ba", "ce", "di", "fo", "gu", "ha", "je", "ki", "lo", "mu", "na", "pe", "ri",
             "so", "tu", "va", "we", "xo", "yu", "za", "bel", "cor", "dan", "fel", "gor",
             "hin", "jas", "kel", "lum", "mor", "nix", "pal", "quor", "ris", "sol", "tam",
             "vek", "wyn", "zor", "thal")

# Reserved top-level domain (RFC 2606): addresses under it can never reach a real host.
MAIL_DOMAINS = ("mail.invalid", "inbox.invalid", "post.invalid")

# Characters of the export format's passwords: letters, digits, punctuation, quotes, backslash.
PASSWORD_ALPHABET = ("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
                     "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def draw(seed: int, tag: str, row_id: Column | str = "id") -> Column:
    """A non-negative 63-bit integer determined by (seed, tag, row id)."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.xxhash64(F.lit(seed).cast("bigint"), F.lit(tag), rid).bitwiseAND(F.lit(_MASK63))


def uniform_int(seed: int, tag: str, lo: Column | int, hi: Column | int,
                row_id: Column | str = "id") -> Column:
    """Uniform integer in [lo, hi], both ends included."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return lo_c.cast("bigint") + F.pmod(draw(seed, tag, row_id), hi_c - lo_c + F.lit(1))


def chance(seed: int, tag: str, pct: float, row_id: Column | str = "id") -> Column:
    """True on ``pct`` percent of rows, drawn in basis points for fractional percentages."""
    return F.pmod(draw(seed, tag, row_id), F.lit(10_000)) < F.lit(int(round(pct * 100)))


def choice(seed: int, tag: str, words: Sequence[str], row_id: Column | str = "id") -> Column:
    """One of ``words``, uniformly."""
    index = F.pmod(draw(seed, tag, row_id), F.lit(len(words))) + F.lit(1)
    return F.element_at(F.array(*[F.lit(w) for w in words]), index.cast("int"))


def timestamp_between(seed: int, tag: str, lo: Column, hi: Column,
                      row_id: Column | str = "id") -> Column:
    """Uniform timestamp_ntz in [lo, hi], a whole number of seconds above lo."""
    span = F.floor(seconds_between(lo, hi)).cast("bigint")
    return plus_seconds(lo, F.pmod(draw(seed, tag, row_id), span + F.lit(1)))


def invented_word(seed: int, tag: str, row_id: Column | str = "id") -> Column:
    """A lower-case word of two or three invented syllables."""
    parts = [choice(seed, f"{tag}:s{i}", SYLLABLES, row_id) for i in range(3)]
    three = F.pmod(draw(seed, f"{tag}:len", row_id), F.lit(2)) == F.lit(1)
    return F.when(three, F.concat(*parts)).otherwise(F.concat(parts[0], parts[1]))


def full_name(seed: int, tag: str, row_id: Column | str = "id") -> Column:
    """Two capitalised invented words separated by one space."""
    return F.concat(F.initcap(invented_word(seed, f"{tag}:first", row_id)), F.lit(" "),
                    F.initcap(invented_word(seed, f"{tag}:last", row_id)))


def password(seed: int, tag: str, length: int = 8, row_id: Column | str = "id") -> Column:
    """``length`` characters from the export alphabet, quotes and backslashes included."""
    n = len(PASSWORD_ALPHABET)
    chars = [F.substr(F.lit(PASSWORD_ALPHABET),
                      (F.pmod(draw(seed, f"{tag}:{i}", row_id), F.lit(n)) + 1).cast("int"),
                      F.lit(1))
             for i in range(length)]
    return F.concat(*chars)
