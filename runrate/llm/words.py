"""Whitespace tokenization and stop word lists shared by the text operators."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, regexp_count, split

from runrate.functions.columns import ColumnOrName

# A word is a run of characters other than ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# The most frequent function words of each language.
STOP_WORDS_BY_LANGUAGE = {
    "de": "als am an auch auf aus bei das dass dem den der des die ein eine einen er es für "
    "hat ich im in ist mit nach nicht sich sie sind und von war wir wird zu",
    "en": "a an and are as at be but by for from had has have he i in is it not of on or she "
    "that the they this to was we were which will with you",
    "es": "a al como con de del el en es esta este ha la las lo los más no o para pero por "
    "que se son su sus un una y",
    "fr": "à au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou "
    "par pas pour que qui se sont sur un une vous",
}
STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())


def coalesce_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: ColumnOrName) -> Column:
    """Return the words of a text in order, or an empty array if it is null."""
    return array_remove(split(coalesce_empty(text), f"{SPACE}+"), "")


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return regexp_count(coalesce_empty(text), lit(f"{NOT_SPACE}+")).cast("long")
