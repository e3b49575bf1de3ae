"""Rule-based document filter that compares a text's make-up with its language.

A document is described by two histograms: the shares of its characters in seven
classes, and the shares of its words that are common words of its language. Each
is compared with the average of that language's documents by Jensen-Shannon
distance. Menus, symbol noise, shouting and keyword lists lie far from it, while
ordinary prose stays close, whatever it is about. Short texts give noisy
histograms, so each comparison has a minimum length.

Everything is a column expression: one pass gathers the references (one row for
each known language), a second one judges each row where it lies. No row moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import add_up, let, words

#: Frequent function words by language code.
COMMON_WORDS = {
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as at be by for from in is it of on that the this to was with".split(),
    "es": "a con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "à au avec dans de des du elle en est et la le les par pour que qui un une".split(),
}
#: Removed from the text one after the other; what is left counts as symbols.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{L}", r"\p{N}", r"[\x20\x09-\x0D]", r"[.,;:?!'()\-]", r"\p{M}")
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Distances run from 0 (same shares) to 1 (nothing in common).
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.28
#: The word histogram of a shorter text says little.
MIN_WORDS_FOR_WORD_DISTANCE = 100


def _cases(listed: list[str]) -> list[str]:
    return [form for word in listed for form in dict.fromkeys((word, word.capitalize()))]


def character_shares(text: Column) -> Column:
    """Share of the characters in each class, symbols last; NULL for an empty text."""

    def lengths(rest: Column, left: int) -> Column:
        if left == 0:
            return F.array(F.length(rest))
        pattern = CHARACTER_CLASSES[len(CHARACTER_CLASSES) - left]
        return let(rest, lambda now: F.concat(F.array(F.length(now)), lengths(F.regexp_replace(now, f"{pattern}+", ""), left - 1)))

    def shares(sizes: Column) -> Column:
        own = F.transform(sizes, lambda size, i: size - F.coalesce(F.get(sizes, i + 1), F.lit(0)))
        return F.when(sizes[0] > 0, F.transform(own, lambda n: n / sizes[0]))

    return let(lengths(text, len(CHARACTER_CLASSES)), shares)


def common_word_shares(tokens: Column, language: str) -> Column:
    """Share of the words that are each common word of ``language``, all other words last."""
    listed = COMMON_WORDS[language]

    def shares(found: Column) -> Column:
        each = F.transform(F.array(*map(F.lit, listed)), lambda word: F.size(found) - F.size(F.array_remove(found, word)))
        return F.transform(F.concat(each, F.array(F.size(tokens) - F.size(found))), lambda n: n / F.size(tokens))

    common = F.transform(F.filter(tokens, lambda word: word.isin(_cases(listed))), F.lower)
    return F.when(F.size(tokens) > 0, let(common, shares))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Root of the Jensen-Shannon divergence in bits of two histograms that each sum to 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)) / 2)


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more.

    Each window's hash is packed with its position into one number, so that a plain
    sort brings equal windows together. A text of n words keeps 64 - log2(n) bits
    of the hash: two different windows of a 100,000-word text meet with a
    probability below 0.0001.
    """

    def covered(windows: Column, bits: Column) -> Column:
        high = lambda key: F.call_function("shiftrightunsigned", key, bits)
        alone = F.lit(False)
        keys = F.transform(windows, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long")))
        again = lambda s: F.filter(s, lambda key, i: F.coalesce(high(key) == high(F.get(s, i - 1)), alone) | F.coalesce(high(key) == high(F.get(s, i + 1)), alone))
        place = lambda key: key.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        starts = F.sort_array(F.transform(let(F.sort_array(keys), again), place))
        return let(starts, lambda s: add_up(F.transform(s, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(s, i + 1) - at, F.lit(width))))))

    def hashed(t: Column) -> Column:
        first = F.slice(t, F.lit(1), F.greatest(F.size(t) - (width - 1), F.lit(0)))
        return F.transform(first, lambda word, i: F.xxhash64(word, *(F.get(t, i + k) for k in range(1, width))))

    def repeated(windows: Column) -> Column:
        some = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(some, let(F.length(F.bin(F.size(windows))), lambda bits: covered(windows, bits))).otherwise(F.lit(0).cast("long"))

    return let(hashed(tokens), repeated)


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long"))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[list[float], list[float]]]:
    """Average character and common-word shares of each known language's documents.

    Every document with enough words counts the same. The result has one entry for
    each language of ``COMMON_WORDS`` that occurs, so it is small at any input size.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(F.col("lang").isin(list(COMMON_WORDS)))

    def by_language(tokens: Column) -> Column:
        shares = F.lit(None).cast("array<double>")
        for code in COMMON_WORDS:
            shares = F.when(F.col("lang") == code, common_word_shares(tokens, code)).otherwise(shares)
        return F.when(F.size(tokens) >= MIN_WORDS, shares)

    shares = known.select("lang", character_shares(F.col("text")).alias("c"), let(words(F.col("text")), by_language).alias("w"))
    width = {"c": len(CHARACTER_CLASSES) + 1, "w": max(map(len, COMMON_WORDS.values())) + 1}
    means = [F.avg(F.get(F.col(kind), F.lit(i))).alias(f"{kind}{i}") for kind, n in width.items() for i in range(n)]
    return {
        row["lang"]: tuple([row[f"{kind}{i}"] for i in range(n) if row[f"{kind}{i}"] is not None] for kind, n in width.items())
        for row in shares.where(F.col("w").isNotNull()).groupBy("lang").agg(*means).collect()
    }


def judge(text: Column, lang: Column, references: dict[str, tuple[list[float], list[float]]]) -> Column:
    """Measures and verdict of one text, as a struct.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (words in repeated three-word windows), ``base_failed`` (too
    short or too repetitive), ``character_distance`` and ``word_distance`` (NULL where
    not compared) and ``kept``. NULL counts as an empty text, which fails. A document
    without a known language is judged by the base rules alone.
    """

    def distances(t: Column, tokens: Column) -> tuple[Column, Column]:
        characters = common = F.lit(None).cast("double")
        for code, (usual_characters, usual_words) in references.items():
            usual = [F.array(*map(F.lit, values)) for values in (usual_characters, usual_words)]
            characters = F.when(lang == code, jensen_shannon_distance(character_shares(t), usual[0])).otherwise(characters)
            common = F.when(lang == code, jensen_shannon_distance(common_word_shares(tokens, code), usual[1])).otherwise(common)
        return characters, F.when(F.size(tokens) >= MIN_WORDS_FOR_WORD_DISTANCE, common)

    def measures(t: Column, tokens: Column) -> Column:
        characters, common = distances(t, tokens)
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(t, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            repeated_lines(t).alias("n_dup_lines"),
            repeated_window_words(tokens).alias("n_repeat_words"),
            characters.alias("character_distance"),
            common.alias("word_distance"),
        )

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        usual = (F.coalesce(m["character_distance"], F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (F.coalesce(m["word_distance"], F.lit(0.0)) <= MAX_WORD_DISTANCE)
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance", "word_distance")
        return F.struct(*(m[name].alias(name) for name in names), failed.alias("base_failed"), (~failed & usual).alias("kept"))

    return let(let(F.coalesce(text, F.lit("")), lambda t: let(words(t), lambda tokens: measures(t, tokens))), verdict)


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row for each row of ``docs``: its id and the fields of :func:`judge`."""
    references = language_references(docs, text, lang)
    judged = docs.select(F.col(doc_id).alias("doc_id"), judge(F.col(text), F.col(lang), references).alias("found"))
    return judged.select("doc_id", "found.*")


def keep_good_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass, unchanged and with all their columns."""
    return docs.where(judge(F.col(text), F.col(lang), language_references(docs, text, lang))["kept"])
