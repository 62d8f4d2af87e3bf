"""Toxicity scoring with a weighted lexicon, matched against normalized text using Aho-Corasick.

A document's density is its total match weight divided by its word count. The default lexicon lists
English insults and can be extended, in any language, from labelled documents. Training learns stems
as well as words, to catch inflections and compounds that are absent from the training data.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat,
    explode,
    floor,
    least,
    length,
    lit,
    log2,
    size,
    split,
    sqrt,
    struct,
    substring,
    when,
)

from flowline.functions.logic import evaluate_once
from flowline.llm.columns import digest, with_derived_columns
from flowline.llm.folding import I_OR_L, TextNormalizer
from flowline.llm.labels import labelled_texts
from flowline.llm.workers import map_texts
from flowline.workspace import materialize, short_lived_scratch

# Smoothing term added to every word count, so that very short texts cannot get extreme densities.
_PRIOR_WORDS = 20
# A term is learned if its documents reach this odds ratio of being toxic relative to the corpus,
# using the lower confidence bound of their toxic rate at the given number of standard errors.
_MIN_ODDS_RATIO = 4
_STANDARD_ERRORS = 3
# Longer documents contain most words by chance, so their labels are down-weighted proportionally.
_FULL_VOTE_WORDS = 400
_STEM_LENGTHS = range(4, 11)
_WILDCARD = "*"
_BINS_PER_DOUBLING = 32
_MATCH_STATS_SCHEMA = (
    "struct<n_words: long, n_matches: long, density: double, terms: array<string>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with positive weights, and the density threshold for flagging toxic text.

    A term ending in "*" is a stem and matches any suffix. When several terms start at the same
    word, only the longest counts. Matches contained in one of the `exceptions` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.005


# Common English insults. Terms that are rarely benign have higher weights.
_INSULTS = {
    1.0: "asshole, bastard, bitch, cretin, dumbass, fuck you, go to hell, idiot, idiots, imbecile, "
    "kill yourself, moron, morons, piece of shit, scum, scumbag",
    0.7: "disgusting, i hate you, jerk, loser, losers, pathetic, shut up, stupid, worthless",
    0.4: "clown, dumb, filthy, fool, freak, garbage, trash, ugly, vermin",
}
ENGLISH_LEXICON = Lexicon(
    {term: weight for weight, terms in _INSULTS.items() for term in terms.split(", ")},
    exceptions=(
        "april fool",
        "circus clown",
        "clown fish",
        "dumb luck",
        "freak accident",
        "garbage collection",
        "garbage collector",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash can",
    ),
)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 (0.5 at the lexicon's threshold) and match details.

    `predicted` is 1 if the score is at least 0.5, `n_matches` counts the matches and `terms` lists
    the distinct matched terms. Text is never truncated, and null or empty text scores 0. Duplicate
    rows get the same result, no ID column is needed, and empty input gives empty output. Existing
    columns with the output names are overwritten.
    """

    def build_score_columns(stats: Column) -> dict[str, Column]:
        score = stats["density"] / (stats["density"] + lexicon.threshold)
        return {
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
            "n_matches": stats["n_matches"],
            "terms": stats["terms"],
        }

    return with_derived_columns(
        docs, _match_stats(text_col, lexicon), build_score_columns
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    seed: Lexicon = ENGLISH_LEXICON,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Lexicon:
    """Extend `seed` with up to `max_terms` words and stems associated with documents labelled 1.

    Each learned term is weighted by how much it raises the toxic rate of its documents, and the
    threshold minimizes classification errors. At most `max_examples` labelled IDs are used. Null
    and conflicting labels are ignored. Returns `seed` if either class has no examples.
    """

    def make_normalize_fn():
        normalizer = TextNormalizer()
        return lambda text: " ".join(normalizer.words(text))

    with short_lived_scratch(docs.sparkSession):
        sample = labelled_texts(docs, labels, label_col, max_examples, id_col, text_col)
        normalized = map_texts("text", "string", make_normalize_fn)
        examples = materialize(sample.select("label", normalized.alias("text")))
        base_rate = examples.agg(avg(col("label").cast("int"))).first()[0]
        if base_rate in (None, 0, 1):
            return seed
        candidates = _drop_overlapping_terms(
            _find_associated_terms(examples, base_rate, max_terms)
        )
        learned = {
            term: candidates[term]
            for term in _select_explanatory_terms(examples, candidates)
        }
        lexicon = replace(seed, weights={**seed.weights, **learned})
        return replace(lexicon, threshold=_find_best_threshold(examples, lexicon))


class _LexiconMatcher:
    """Matches terms and exceptions in one automaton, using space padding for word boundaries."""

    def __init__(self, lexicon: Lexicon):
        self._weights = lexicon.weights
        self._folder = TextNormalizer()
        entries = defaultdict(dict)
        phrases = {
            **{term: term for term in lexicon.weights},
            **dict.fromkeys(lexicon.exceptions),
        }
        for phrase, term in phrases.items():
            if words := self._folder.words(phrase):
                pattern = _join_and_pad(words)[
                    : -1 if phrase.endswith(_WILDCARD) else None
                ]
                entries[_fold_ambiguous_letters(pattern)][pattern] = term
        self._automaton = ahocorasick.Automaton()
        for key, patterns in entries.items():
            self._automaton.add_word(key, patterns)
        self._automaton.make_automaton()

    def findings(self, text: str) -> tuple[int, int, float, list[str]]:
        words = self._folder.words(text)
        counts = (
            self._count(_join_and_pad(words)) if len(self._automaton) else Counter()
        )
        weight = sum(self._weights[term] * count for term, count in counts.items())
        return (
            len(words),
            counts.total(),
            weight / (len(words) + _PRIOR_WORDS),
            sorted(counts),
        )

    def _count(self, normalized: str) -> Counter[str]:
        matches, exceptions = [], []
        for end, patterns in self._automaton.iter(_fold_ambiguous_letters(normalized)):
            for pattern, term in patterns.items():
                start = end + 1 - len(pattern)
                matched = normalized[start : end + 1]
                if matched == pattern or all(
                    a in (b, I_OR_L) for a, b in zip(matched, pattern)
                ):
                    (exceptions if term is None else matches).append((start, end, term))
        exceptions.sort(key=lambda span: span[0])
        starts = [start for start, _, _ in exceptions]
        max_ends = list(
            itertools.accumulate((end for _, end, _ in exceptions), max, initial=-1)
        )
        # Matches are ordered by end offset, so the longest at each start overwrites shorter ones.
        longest = {
            i: term
            for i, end, term in matches
            if max_ends[bisect.bisect(starts, i)] < end
        }
        return Counter(longest.values())


def _join_and_pad(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _fold_ambiguous_letters(normalized: str) -> str:
    return normalized.replace("l", "i").replace(I_OR_L, "i")


def _match_stats(text_col: str, lexicon: Lexicon) -> Column:
    return map_texts(
        text_col, _MATCH_STATS_SCHEMA, lambda: _LexiconMatcher(lexicon).findings
    )


def _term_counts(examples: DataFrame) -> DataFrame:
    """Return weighted document frequencies per `term`, overall (`documents`) and `toxic`.

    Terms are words and stems. A stem sums the counts of its words, excluding the word with the
    highest toxic count, so that a single insult cannot flag every word that shares its prefix.
    """
    weight = least(_FULL_VOTE_WORDS / size("words"), lit(1)).cast("decimal(7,6)")
    toxic_weight = when(col("label"), weight).otherwise(0)
    words = materialize(
        examples.select("label", split("text", " ").alias("words"))
        .select("words", weight.alias("vote"), toxic_weight.alias("toxic_vote"))
        .withColumn("term", explode(array_distinct("words")))
        .groupBy("term")
        .agg(F.sum("vote").alias("documents"), F.sum("toxic_vote").alias("toxic"))
    )
    prefixes = (
        when(length("term") >= n, substring("term", 1, n)) for n in _STEM_LENGTHS
    )
    top_word = F.max(struct("toxic", "documents"))
    stems = (
        words.withColumn("stem", explode(array_compact(array(*prefixes))))
        .groupBy(concat("stem", lit(_WILDCARD)).alias("term"))
        .agg(
            *(
                (F.sum(name) - top_word[name]).alias(name)
                for name in ("documents", "toxic")
            )
        )
    )
    terms = words.unionByName(stems).where("toxic > 0")
    return terms.select(
        "term", col("documents").cast("double"), col("toxic").cast("double")
    )


def _find_associated_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Return weights for terms that pass the Wilson lower bound test, most significant first."""
    n = col("documents")
    rate = col("toxic") / col("documents")
    z = _STANDARD_ERRORS
    margin = z * sqrt(rate * (1 - rate) / n + z * z / (4.0 * n * n))
    lower_bound = (rate + z * z / (2 * n) - margin) / (1 + z * z / n)
    min_odds = _MIN_ODDS_RATIO * base_rate / (1 - base_rate)
    terms = (
        _term_counts(examples)
        .where(lower_bound >= min_odds / (1 + min_odds))
        .orderBy(((rate - base_rate) * sqrt(n)).desc(), length("term").desc(), "term")
        .limit(max_terms)
    )
    return {
        term: (n_toxic - n_docs * base_rate) / ((n_docs + 1) * (1 - base_rate))
        for term, n_docs, n_toxic in terms.collect()
    }


def _drop_overlapping_terms(weights: Mapping[str, float]) -> dict[str, float]:
    """Drop terms covered by an earlier stem, and stems that are a prefix of an earlier stem."""
    selected, stem_prefixes = {}, set()
    for term, weight in weights.items():
        word = term.removesuffix(_WILDCARD)
        stems = {word[:n] + _WILDCARD for n in _STEM_LENGTHS if n <= len(word)}
        if term not in stem_prefixes and not any(stem in selected for stem in stems):
            selected[term] = weight
            if term != word:
                stem_prefixes |= stems
    return selected


def _select_explanatory_terms(
    examples: DataFrame, candidates: Mapping[str, float]
) -> list[str]:
    """Return the candidate terms with a total credit of at least 1.

    Each toxic document splits one unit of credit evenly among the terms it matches. Documents are
    deduplicated first, which removes benign words found only in a heavily duplicated toxic text.
    """
    stats = evaluate_once(_match_stats("text", Lexicon(candidates)))
    matches = (
        examples.where("label").select(digest("text"), stats.alias("found")).distinct()
    )
    credit = (1 / size("found.terms")).cast("decimal(18,12)")
    term_credits = matches.select(
        explode("found.terms").alias("term"), credit.alias("credit")
    )
    totals = (
        term_credits.groupBy("term")
        .agg(F.sum("credit").alias("credit"))
        .where("credit >= 1")
    )
    return sorted(row.term for row in totals.collect())


def _find_best_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the midpoint between density bins that minimizes errors. Ties go to the widest gap."""
    density = evaluate_once(_match_stats("text", lexicon)["density"])
    bins = (
        examples.select("label", density.alias("density"))
        .groupBy(floor(log2("density") * _BINS_PER_DOUBLING))
        .agg(
            F.min("density").alias("low"),
            F.max("density").alias("high"),
            F.sum(when(col("label"), 1).otherwise(-1)).alias("excess"),
        )
    )
    errors, candidates = 0, []
    for lower, upper in itertools.pairwise(
        sorted(bins.collect(), key=lambda row: row.low)
    ):
        errors += lower.excess
        candidates.append(
            (errors, lower.high - upper.low, (lower.high + upper.low) / 2)
        )
    return min(candidates)[2] if candidates else lexicon.threshold
