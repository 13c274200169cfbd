"""Quality rules: statistics against a plain count, and verdicts on prose and junk."""

import random
import re

import pytest

from framecount.llm import rules, shared

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(repeated),
    )


def test_statistics_equal_a_plain_count(spark, sf001):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a b c a b c", "x\x1cy z é漢 |##", "same\nsame\n\nsame \nsame"]
    texts += ["".join(rng.choice("aab  \n#é") for _ in range(rng.randint(1, 120))) for _ in range(100)]
    texts += [d.text for d in shared.table(spark, sf001, "documents").limit(40).collect() if len(d.text) < 8000]
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for r in rules.measure(docs).collect():
        assert tuple(r)[1:6] == _plain(texts[r.doc_id]), texts[r.doc_id]


def test_verdicts_agree_with_quality_labels(spark, sf01):
    labels = {r.doc_id: r.quality for r in shared.table(spark, sf01, "labels").collect()}
    rows = [r for r in rules.rule_verdicts(spark, sf01).collect() if r.doc_id in labels and not r.base_failed]
    assert sum(r.kept == (labels[r.doc_id] == 1) for r in rows) >= 0.97 * len(rows)


def test_empty_and_tiny_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "Some words. " * 3)], "doc_id long, text string")
    assert [r.kept for r in rules.filtered(docs).collect()] == [False] * 3
    assert rules.filtered(docs.limit(0)).count() == 0


# Word lists made up for the test; a text is a shuffle of them in sentences.
LANGUAGES = {
    "ru": "город река старый дом человек видел большой мост утром дорога снова новый школа книга говорил вечер письмо лес",
    "el": "πόλη ποτάμι παλιό σπίτι άνθρωπος είδε μεγάλη γέφυρα πρωί δρόμος ξανά νέο σχολείο βιβλίο μίλησε βράδυ γράμμα δάσος",
    "ar": "مدينة نهر قديم بيت رجل رأى كبير جسر صباح طريق مرة جديد مدرسة كتاب تكلم مساء رسالة غابة",
    "hi": "शहर नदी पुराना मकान आदमी देखा बड़ा पुल सुबह सड़क फिर नया विद्यालय किताब बोला शाम चिट्ठी जंगल",
    "ka": "ქალაქი მდინარე ძველი სახლი კაცი ნახა დიდი ხიდი დილა გზა ისევ ახალი სკოლა წიგნი თქვა საღამო წერილი ტყე",
}


def _prose(words, rng):
    sentences = [" ".join(rng.sample(words, 9)) for _ in range(12)]
    return " ".join(s[0].upper() + s[1:] + "." for s in sentences)


@pytest.mark.parametrize("language", LANGUAGES)
@pytest.mark.parametrize("alone", [True, False])
def test_clean_text_of_any_script_is_kept(spark, sf001, language, alone):
    rng = random.Random(5)
    texts = [_prose(LANGUAGES[language].split(), rng) for _ in range(20)]
    if language == "ka":  # written without capitals
        texts = [t.lower() for t in texts]
    docs = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    if not alone:
        docs = docs.unionByName(shared.table(spark, sf001, "documents").select("doc_id", "text"))
    found = [r for r in rules.filtered(docs).collect() if r.doc_id < 0]
    assert len(found) == 20 and all(r.kept for r in found)
    junk = [(i, t + " #|" * 60) for i, t in enumerate(texts[:5])]
    mixed = docs.unionByName(spark.createDataFrame([(10**9 + i, t) for i, t in junk], "doc_id long, text string"))
    assert not any(r.kept for r in rules.filtered(mixed).collect() if r.doc_id >= 10**9)
