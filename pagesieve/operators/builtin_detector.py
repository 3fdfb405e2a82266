"""Rule-based natural language detector, for use when no labelled training data is available.

The text's dominant script determines the candidate languages. If several languages use that script,
each is scored on the features found in the text: the common words and characteristic letters listed
in ``languages.toml``. Each feature counts once, with its weight split among the languages that list
it. Scoring uses only built-in functions and needs no shuffle, so it supports streaming DataFrames.
"""

import json
import tomllib
from collections import Counter
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum score for the top language, and its minimum absolute and relative margin over the second.
MIN_SCORE = 1.0
MIN_MARGIN = 0.4
MIN_MARGIN_RATIO = 0.1

# Letters are a weaker signal than words because they also appear in foreign names.
_LETTER_WEIGHT = 0.5
# Prefix that distinguishes letter features from single-letter words.
_LETTER_MARK = "-"
# Count kana as Han, since Japanese text mixes the two.
_EXTRA_SCRIPT_PATTERNS = {"Han": r"\p{IsHiragana}\p{IsKatakana}"}
_MODEL_SCHEMA = (
    "map<string, array<struct<language: string, weights: map<string, double>>>>"
)


class BuiltinDetector:
    """Labels texts with ISO 639-1 codes, or null if no language is detected with confidence."""

    def __init__(self):
        profiles = tomllib.loads(
            files(__package__).joinpath("languages.toml").read_text("utf-8")
        )
        entries = [
            entry for languages in profiles.values() for entry in languages.values()
        ]
        self._letters = "".join(
            sorted({c for entry in entries for c in entry.get("letters", "")})
        )
        self._model = {
            script: _build_language_weights(languages)
            for script, languages in profiles.items()
        }

    def label(self, pages: DataFrame) -> DataFrame:
        text = F.lower(F.make_valid_utf8("raw_text"))
        return pages.withColumn("language", _evaluate_once(text, self._detect))

    def _detect(self, text: Column) -> Column:
        model = F.from_json(
            F.lit(json.dumps(self._model, ensure_ascii=False)), _MODEL_SCHEMA
        )
        candidates = F.try_element_at(model, self._script(text))

        def rank_candidates(features: Column) -> Column:
            def score_candidate(candidate: Column) -> Column:
                weights = candidate["weights"]
                matches = F.array_intersect(F.map_keys(weights), features)
                score = F.aggregate(
                    matches, F.lit(0.0), lambda acc, feature: acc + weights[feature]
                )
                return F.struct(
                    score.alias("score"), candidate["language"].alias("language")
                )

            return F.sort_array(F.transform(candidates, score_candidate), asc=False)

        return _evaluate_once(
            _evaluate_once(self._clues(text), rank_candidates),
            _select_confident_language,
        )

    def _clues(self, text: Column) -> Column:
        """Extract the distinct word and letter features that are in the model's vocabulary."""
        vocabulary = {
            feature
            for entries in self._model.values()
            for e in entries
            for feature in e["weights"]
        }
        # A SQL IN list takes a single JVM call to build, and Spark optimizes it into a hash set.
        in_vocabulary = F.expr(
            f"word -> word IN ({', '.join(map(repr, sorted(vocabulary)))})"
        )
        words = F.call_function(
            "filter", F.split(text, r"[^\p{L}\p{M}]+"), in_vocabulary
        )
        letters = F.array_distinct(
            F.split(F.regexp_replace(text, r"\p{ASCII}+", ""), "")
        )
        known_letters = F.filter(
            letters, lambda letter: F.contains(F.lit(self._letters), letter)
        )
        letter_features = F.transform(
            known_letters, lambda letter: F.concat(F.lit(_LETTER_MARK), letter)
        )
        return F.array_union(words, letter_features)

    def _script(self, text: Column) -> Column:
        """Return the dominant script, if any. Mostly Latin texts need only two passes."""

        def count_letters(letters: Column, script: str) -> Column:
            non_script_pattern = (
                rf"[^\p{{Is{script}}}{_EXTRA_SCRIPT_PATTERNS.get(script, '')}]+"
            )
            return F.length(F.regexp_replace(letters, non_script_pattern, ""))

        def find_dominant_script(letters: Column) -> Column:
            counts = [
                F.struct(count_letters(letters, script), F.lit(script))
                for script in self._model
            ]
            top_script = F.array_max(
                F.array(*counts, F.struct(F.lit(0), F.lit("none")))
            )["col2"]
            return F.when(
                2 * count_letters(letters, "Latin") > F.length(letters), "Latin"
            ).otherwise(top_script)

        return _evaluate_once(
            F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""), find_dominant_script
        )


def _build_language_weights(languages: dict[str, dict[str, str]]) -> list[dict]:
    """Compute the feature weights for each language of a single script."""
    base_weights = {
        language: dict.fromkeys(entry.get("words", "").split(), 1.0)
        | {_LETTER_MARK + letter: _LETTER_WEIGHT for letter in entry.get("letters", "")}
        for language, entry in languages.items()
    }
    feature_counts = Counter(
        feature for weights in base_weights.values() for feature in weights
    )
    return [
        {
            "language": language,
            "weights": {f: round(w / feature_counts[f], 3) for f, w in weights.items()},
        }
        for language, weights in base_weights.items()
    ]


def _select_confident_language(ranking: Column) -> Column:
    top_score, second_score = (F.get(ranking, rank)["score"] for rank in range(2))
    required_margin = F.greatest(F.lit(MIN_MARGIN), MIN_MARGIN_RATIO * top_score)
    is_confident = (top_score >= MIN_SCORE) & (
        top_score - second_score >= required_margin
    )
    return F.when(second_score.isNull() | is_confident, F.get(ranking, 0)["language"])


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]
