from collections import Counter

from pagesieve.plans import languages
from tests import brute_force, odd_tables
from tests.helpers import to_multiset


def test_language_cross_validation(spark, tables, messages):
    result = languages.language_cross_validation(spark, tables.folder).collect()
    folds = {row.sample_id: row.fold for row in result}
    samples = [
        (sample_id, language, text)
        for sample_id, language, text in tables.rows("lang_samples")
        if language is not None and (text or "").strip(brute_force.BLANK_CHARS)
    ]
    assert len({(text, folds[i]) for i, _, text in samples}) == len(
        {text for *_, text in samples}
    )

    models = [
        brute_force.profiles(s for s in samples if folds[s[0]] != fold)
        for fold in range(5)
    ]
    expected, long_text_correct = [], []
    for sample_id, language, text in samples:
        predicted = brute_force.label(text, models[folds[sample_id]])
        expected.append(
            (sample_id, language, folds[sample_id], predicted, predicted == language)
        )
        if len(text) >= 200:
            long_text_correct.append(predicted == language)
        assert f"Language {language}: precision" in messages.text
    assert to_multiset(result) == to_multiset(expected)
    assert sum(long_text_correct) >= 0.9 * len(long_text_correct)


def test_language_precision_recall(spark, tables):
    predictions = languages.language_cross_validation(spark, tables.folder).collect()
    labelled = Counter(row.language for row in predictions)
    predicted = Counter(row.predicted for row in predictions)
    correct = Counter(row.language for row in predictions if row.correct)
    result = languages.language_precision_recall(spark, tables.folder)
    assert to_multiset(result.drop("precision")) == to_multiset(
        (code, n, predicted[code], correct[code], correct[code] / n)
        for code, n in labelled.items()
    )


def test_detect_language_pretrained_preserves_all_pages(spark, tables):
    result = languages.detect_language_pretrained(spark, tables.folder).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        tables.rows("parsed_records")
    )
    assert not any(row.language for row in result if not (row.raw_text or "").strip())


def test_detect_language_pretrained_labels_real_languages(spark, tmp_path):
    texts = {"de": odd_tables.GERMAN, "el": odd_tables.GREEK, "it": odd_tables.ITALIAN}
    odd_tables.write(
        tmp_path, {"parsed_records": [(*page, "f") for page in texts.items()]}
    )
    result = languages.detect_language_pretrained(spark, str(tmp_path))
    assert to_multiset(result.select("url", "language")) == to_multiset(
        zip(texts, texts)
    )
