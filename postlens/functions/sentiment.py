"""Sentiment labels: the lexicon labeller, label normalisation and scores.

The lexicon is a small dimension table. It is read once, its size is checked
against a bound, and it is inlined into the query as a map literal, so
labelling is a per-row expression with no join, no shuffle and no Python.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import ASCII_SPACE, TOKEN_PATTERN

LABELS = ("positive", "negative", "neutral")

# Largest lexicon inlined into a query plan. A lexicon is a word list, so it
# stays far below this; a larger table is refused rather than silently
# shipped to every task.
MAX_LEXICON_TERMS = 20_000

# Sentence ends: a run of . ! or ? followed by ASCII white space or the end.
SENTENCE_END = rf"[.!?]+(?={ASCII_SPACE}|$)"


@dataclass(frozen=True)
class Lexicon:
    """Term weights and negators of the word-lexicon labeller."""

    weights: dict
    negators: frozenset

    @classmethod
    def from_table(cls, lexicon: DataFrame, max_terms: int = MAX_LEXICON_TERMS) -> "Lexicon":
        """Read a ``(term, weight, negator)`` table, refusing one over ``max_terms`` rows."""
        rows = (lexicon.select("term", "weight", "negator")
                .where(F.col("term").isNotNull())
                .limit(max_terms + 1).collect())
        if len(rows) > max_terms:
            raise ValueError(f"lexicon has more than {max_terms} terms")
        weights = {r.term: int(r.weight or 0) for r in rows if r.weight}
        negators = frozenset(r.term for r in rows if r.negator)
        return cls(weights, negators)

    def weight_map(self) -> Column:
        pairs = []
        for term, weight in sorted(self.weights.items()):
            pairs += [F.lit(term), F.lit(weight)]
        if not pairs:
            return F.create_map().cast("map<string,int>")
        return F.create_map(*pairs)

    def negator_array(self) -> Column:
        if not self.negators:
            return F.array().cast("array<string>")
        return F.array(*[F.lit(t) for t in sorted(self.negators)])


def first_sentence_tokens(text: Column) -> Column:
    """Lower-cased tokens of the first sentence that holds any token (empty if none).

    Text before the first token character cannot hold a token, so the
    deciding sentence runs from that character to the next sentence end.
    Two regular expressions cut it out without splitting the whole text.
    """
    from_first_token = F.regexp_extract(text, r"(?s)[\p{L}\p{N}_].*", 0)
    sentence = F.regexp_extract(from_first_token, rf"(?s)^(.*?)(?:{SENTENCE_END}|$)", 1)
    return F.transform(F.regexp_extract_all(sentence, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def lexicon_score(text: Column, lexicon: Lexicon) -> Column:
    """Sum of token weights of the deciding sentence; a token after a negator flips.

    One fold over the tokens carries whether the previous token was a
    negator along with the running sum.
    """
    weights = lexicon.weight_map()
    negators = lexicon.negator_array()
    start = F.struct(F.lit(False).alias("negated"), F.lit(0).alias("score"))

    def step(acc, token):
        w = F.coalesce(F.try_element_at(weights, token), F.lit(0))
        return F.struct(
            F.coalesce(F.array_contains(negators, token), F.lit(False)).alias("negated"),
            (acc["score"] + F.when(acc["negated"], -w).otherwise(w)).alias("score"))

    return F.aggregate(first_sentence_tokens(text), start, step, lambda acc: acc["score"])


def classify(text: Column, lexicon: Lexicon) -> Column:
    """``positive``, ``negative`` or ``neutral`` for a text; never null."""
    by_sign = F.array(F.lit("negative"), F.lit("neutral"), F.lit("positive"))
    sign = F.signum(lexicon_score(text, lexicon)).cast("int")
    return F.coalesce(F.get(by_sign, sign + 1), F.lit("neutral"))


def normalize_label(labels: Column, error: Column = None) -> Column:
    """Reduce a model's label list to one label: the first, if exactly positive or negative.

    Anything else (no output, a null or other first label, a failed call)
    gives ``neutral``. Only the first label counts.
    """
    first = F.get(labels, 0)
    ok = first.isin("positive", "negative")
    if error is not None:
        ok = ok & error.isNull()
    return F.when(F.coalesce(ok, F.lit(False)), first).otherwise(F.lit("neutral"))


def label_score(label: Column) -> Column:
    """Gauge score of a label: positive 1, negative -1, anything else 0."""
    return (F.when(label == "positive", F.lit(1))
            .when(label == "negative", F.lit(-1))
            .otherwise(F.lit(0)))
