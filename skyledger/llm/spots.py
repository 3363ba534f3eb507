"""Fingerprints of documents from what follows common words (SpotSigs).

Common words, the anchors, occur all over running text but hardly in navigation
or markup.  Each anchor with the chain of content words after it is a signature;
a document's fingerprint is the set of its signatures.  Everything here is a
column expression, so the work stays in the engine's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of many languages; of Chinese and Japanese, common characters.
ANCHORS = (
    "the a an and of to in is was for that with on it as by at from are be or this "
    "der die das und von zu den des dem ein eine ist mit im für auf nicht sich "
    "le la les de du et est un une en que dans pour sur au il qui pas "
    "el los las y del se por con una su para es no lo "
    "il che non di gli della sono è e o os não uma com em do da na "
    "het een van dat niet voor zijn och att som av till inte är og af til ikke "
    "i w z nie się jest że je aby și nu este care pentru az és egy hogy nem ja oli että ei "
    "ve bir bu için ile yang dan dengan untuk dari ini và của là có không được "
    "и в не что я с он как это по но из у к о на і та за και το του η της να που με "
    "في من على إلى أن عن و از به که این را של את על לא זה הוא के का की में है और से को 및 수 있는 그 이 "
    "的 是 在 了 不 和 有 我 他 这 這 也 の に は を た が で て と も"
).split()
#: Content words in a chain.
CHAIN = 2
#: In texts without anchors, one word in so many takes their place.
SAMPLED = 4
#: Characters of scripts without spaces (Thai, Lao, Burmese, Khmer, Japanese, Chinese), each a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\x{20000}-\x{3FFFF}]"
#: Sets whose lengths differ more than this are not compared.
LEAST_LIKENESS = 0.1


def _any_anchor() -> str:
    """A pattern for one anchor after a space, which looks at words of an anchor's length only, by first letter."""
    rest: dict[str, list[str]] = {}
    for word in sorted(set(ANCHORS)):
        rest.setdefault(word[0], []).append(word[1:])
    letters = "|".join(f"{letter}(?:{'|'.join(ends)})" for letter, ends in rest.items())
    return f" (?=[{''.join(rest)}][^ ]{{0,{max(map(len, ANCHORS)) - 1}}}+ )(?:{letters})(?= )"


def _sampled_chains(words: Column, every: int) -> Column:
    """Codes of the chains after words whose own hash is a multiple of ``every``."""

    def codes(w: Column) -> Column:
        after = F.transform(w, lambda x, i: F.when(F.pmod(F.hash(x), F.lit(every)) == 0, F.slice(w, i + 2, F.lit(CHAIN))))
        return F.transform(F.filter(after, lambda c: F.size(c) == CHAIN), lambda c: F.hash(F.array_join(c, " ")))

    return F.sort_array(F.array_distinct(F.transform(F.array(F.filter(F.split(words, " "), lambda w: w != "")), codes)[0]))


def _or_else(codes: Column, other: Column) -> Column:
    """``codes``, worked out once, or where they are empty ``other``, which is worked out only there."""
    return F.transform(F.array(codes), lambda c: F.when(F.size(c) > 0, c).otherwise(other))[0]


def fingerprint(text: Column) -> Column:
    """The sorted set of signature codes of a whole text.

    Case, ASCII and East Asian punctuation and spacing don't count.  In a text
    without an anchor that content words follow, words chosen by their hash serve
    as anchors, or every word if that chooses none.  A text too short for a chain
    has one signature, the whole text; so have null and empty texts, which are equal.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-/:-@\[-`{-\x7F\u3000-\u303F\uFF00-\uFF0F\uFF1A-\uFF20]+", " "), F.lit(" "))
    words = F.regexp_replace(words, UNSPACED, " $0 ")
    words = F.regexp_replace(words, "  +", " ")
    marked = F.regexp_replace(words, _any_anchor(), " ~")
    # The same chain follows each of several anchors in a row, so one of them is enough.
    marked = F.regexp_replace(marked, "~[~ ]*~", "~")
    chain = " (?:~ )?".join(["[^~ ]++"] * CHAIN)
    chains = F.regexp_extract_all(marked, F.lit(f"~ (?=({chain}))"), F.lit(1))
    codes = F.sort_array(F.array_distinct(F.transform(chains, lambda c: F.hash(F.replace(c, F.lit("~ "), F.lit(""))))))
    whole = F.array(F.hash(F.lower(F.coalesce(text, F.lit("")))))
    return _or_else(codes, _or_else(_sampled_chains(words, SAMPLED), _or_else(_sampled_chains(words, 1), whole)))


def as_text(codes: Column) -> Column:
    """A fingerprint as a string, eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def length_class(codes: Column) -> Column:
    """Sets are partitioned by length; each class goes up to twice its least length."""
    return F.floor(F.log2(F.size(codes))).cast("int")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints.

    It can't exceed the ratio of their lengths.  Where that is below
    LEAST_LIKENESS the sets are not compared and the result is 0.
    """
    n, m = F.size(a), F.size(b)
    both = F.size(F.array_intersect(a, b))
    far = (F.abs(length_class(a) - length_class(b)) > 4) | (F.least(n, m) < F.greatest(n, m) * LEAST_LIKENESS)
    return F.when(far, F.lit(0.0)).otherwise(both / (n + m - both))
