"""Rule-based quality filtering with weak supervision, using only DataFrame functions.

Each rule votes that a document is good or bad, or abstains. Expectation-maximisation estimates each
rule's accuracy on good and bad documents from the votes alone. Documents are classified by their
posterior probability of being good, so failing a single rule does not necessarily reject one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.llm.corpus import WHITESPACE_CHARS, WORD_PATTERN, text_hash, texts
from peerlens.sources.scratch import materialise

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard limits on word count and percentage of repeated words, applied regardless of the votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be
    de la le les et des un une du en que qui pour dans est
    der die das und den von zu mit ist ein eine nicht auf für sich
    el los las y del se por con una para es al su no lo
""".split()


@dataclass(frozen=True)
class Rule:
    """SQL conditions on :func:`compute_text_metrics` columns. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> Column:
        """The rule's vote; it abstains on a text without words."""
        vote = F.when(F.col("n_words") == 0, ABSTAIN).when(F.expr(self.bad), BAD)
        return vote.when(F.expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters <= 0.08 * word_chars",
        "n_non_letters > 0.25 * word_chars",
    ),
    Rule("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule(
        "bare_marks", "n_bare_marks <= 0.03 * n_words", "n_bare_marks > 0.15 * n_words"
    ),
    Rule(
        "stop_words", "n_stop_words >= 0.1 * n_words", "n_stop_words < 0.03 * n_words"
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines >= 0.9 * n_lines",
        "n_ended_lines < 0.3 * n_lines",
    ),
    Rule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    Rule(
        "repeated_words",
        "n_repeat_words <= 0.15 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars BETWEEN 3.5 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
)


def _count_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by a duplicate word trigram.

    Sorting the trigrams within each row makes duplicates adjacent, which avoids a shuffle.
    """
    n_trigrams = F.greatest(F.size("words") - 2, F.lit(0))
    shifted = [
        F.slice("words", shift, n_trigrams).alias(f"w{shift}") for shift in (1, 2, 3)
    ]
    starts = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams).alias("start")
    df = df.withColumn("windows", F.sort_array(F.arrays_zip(*shifted, starts)))

    def locate_repeats(left: Column, right: Column) -> Column:
        are_equal = (
            (left.w3 == right.w3) & (left.w2 == right.w2) & (left.w1 == right.w1)
        )
        positions = [
            trigram.start + shift for trigram in (left, right) for shift in range(3)
        ]
        return F.when(are_equal, F.array(*positions)).otherwise(F.array())

    positions = F.flatten(
        F.zip_with("windows", F.slice("windows", 2, n_trigrams), locate_repeats)
    )
    return df.withColumn("n_repeat_words", F.size(F.array_distinct(positions)))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the counts the rules use, computed over the full text.

    Lines are split on line feeds, and blank lines are ignored. ``n_bare_marks`` counts words that
    consist only of ASCII punctuation.
    """
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    tokenised = texts(docs).withColumns(
        {"words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), "lines": lines}
    )
    punct_only_pattern = (
        rf"\p{{Punct}}(?<![^{WHITESPACE_CHARS}].)\p{{Punct}}*+(?![^{WHITESPACE_CHARS}])"
    )

    def has_terminal_punctuation(line: Column) -> Column:
        return F.substring(F.rtrim(line, F.lit(" \t\r")), -1, 1).isin(*".!?\"')”»。")

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_ended_lines": F.size(F.filter("lines", has_terminal_punctuation)),
        "n_non_letters": F.regexp_count("text", F.lit(r"[\p{Punct}0-9]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_bare_marks": F.regexp_count("text", F.lit(punct_only_pattern)),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
    }
    return _count_repeated_words(tokenised).select(
        "doc_id",
        text_hash(),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    on_good: Sequence[float]
    on_bad: Sequence[float]

    @classmethod
    def presumed(cls, rules: int) -> LabelModel:
        """Return the prior: most documents are good and rarely fail a rule; bad ones fail some."""
        return cls(0.8, [0.97] * rules, [0.35] * rules)

    @property
    def parameters(self) -> list[float]:
        return [self.good_share, *self.on_good, *self.on_bad]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(log(self.good_share / (1 - self.good_share)))
        for i, (sensitivity, specificity) in enumerate(zip(self.on_good, self.on_bad)):
            # A rule that is worse than chance is ignored, not inverted.
            good_weight = max(log(sensitivity / (1 - specificity)), 0.0)
            bad_weight = min(log((1 - sensitivity) / specificity), 0.0)
            log_odds += F.expr(f"array({bad_weight}D, 0D, {good_weight}D)")[
                votes[i] - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))


def _run_em_step(
    model: LabelModel, patterns: DataFrame, prior_weight: float
) -> LabelModel:
    """Run one expectation-maximisation step as a single aggregation over the vote patterns."""
    n_rules = len(model.on_good)
    n_good = F.col("count") * model.probability(F.col("votes"))
    expected = patterns.withColumns({"good": n_good, "bad": F.col("count") - n_good})
    # Compute the expected number of hits and trials for each parameter.
    agg_exprs = ["array(sum(good), sum(count))"]
    for class_col, correct_vote in (("good", GOOD), ("bad", BAD)):
        for i in range(n_rules):
            hits = f"sum(if(votes[{i}] = {correct_vote}, {class_col}, 0))"
            agg_exprs.append(
                f"array({hits}, sum(if(votes[{i}] = {ABSTAIN}, 0, {class_col})))"
            )
    totals = [
        (hits or 0, trials or 0)
        for hits, trials in expected.selectExpr(*agg_exprs).first()
    ]
    pseudo_count = 1 + prior_weight * totals[0][1]
    good_share, *accuracies = (
        (hits + pseudo_count * prior) / (trials + pseudo_count)
        for (hits, trials), prior in zip(
            totals, LabelModel.presumed(n_rules).parameters
        )
    )
    return LabelModel(good_share, accuracies[:n_rules], accuracies[n_rules:])


def fit_label_model(
    votes: DataFrame,
    rules: int,
    prior_weight: float = 0.01,
    tolerance: float = 1e-3,
    max_steps: int = 50,
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` arrays of all documents, without labels.

    Documents are first counted by vote pattern, of which there are at most ``3 ** rules``. The
    prior is weighted as a ``prior_weight`` fraction of the corpus, regardless of its size. This
    prevents a corpus without bad documents from being split into two classes of good ones.
    """
    patterns = materialise(
        votes.groupBy("votes").count().coalesce(1), "vote-patterns"
    ).coalesce(1)
    model = LabelModel.presumed(rules)
    for _ in range(max_steps):
        previous, model = model, _run_em_step(model, patterns, prior_weight)
        if (
            max(abs(a - b) for a, b in zip(previous.parameters, model.parameters))
            < tolerance
        ):
            break
    return model


def judge_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the :func:`compute_text_metrics` columns and the filter decision for every row.

    ``base_failed`` flags documents that are too short (including null and empty texts) or too
    repetitive. Others are ``kept`` if their ``quality_probability`` is at least
    ``min_probability``. ``objections`` lists the rules that voted ``BAD``. Duplicate rows each
    count in the fit and get the same result. Other input columns are ignored, and empty input
    produces no rows.
    """
    metrics = materialise(compute_text_metrics(docs), "text-measures")
    votes = metrics.withColumn("votes", F.array(*(rule.vote for rule in rules)))
    probability = fit_label_model(votes, len(rules)).probability(F.col("votes"))
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    failed_rules = (
        F.when(F.col("votes")[i] == BAD, rule.name) for i, rule in enumerate(rules)
    )
    return votes.select(
        *metrics.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("quality_probability"),
        F.array_compact(F.array(*failed_rules)).alias("objections"),
    )
