"""Document operators against plain Python versions. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyfold.llm import decontaminate, language, mixing, quality, repeats, sharding, similar_sets, toxicity
from skyfold.llm.common import save

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def made_up_texts(seed=1, n=60):
    """Unrelated texts, near copies at many similarities, exact copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    fresh = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    texts = []
    for _ in range(n):
        base = fresh(rng.choice([3, 12, 40, 90, 250]))
        texts.append(base)
        for _ in range(rng.randrange(6)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
    passage = fresh(60)
    texts += [fresh(80) + passage + fresh(30), fresh(10) + passage, ["One"], ["one"], fresh(2)]
    rows = [(" ".join(t) if i % 3 else "\n".join(t)) for i, t in enumerate(texts)] + [None, "", " \t\n", None]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def shingles(text, n):
    found = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} or ({tuple(found)} if found else set())


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_sets_equal_all_pairs(docs, texts, n, percent):
    sets = [shingles(t, n) for t in texts]
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_sets(docs, n, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert len(set(root)) < len(root)


def test_similar_sets_in_parts(docs, monkeypatch):
    whole = sorted(similar_sets.similar_sets(docs, 3, 70).collect())
    monkeypatch.setattr(similar_sets, "FAMILY_BLOCK", 2)
    assert sorted(similar_sets.similar_sets(docs, 3, 70).collect()) == whole


def test_similar_sets_through_rows_without_id(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(4, " ".join(words[:90])), (None, " ".join(words[5:95])), (None, " ".join(words[5:95])), (9, " ".join(words[10:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_sets.similar_sets(docs, 3, 88).collect()
    assert len(got) == 4 and {r.component_id for r in got} == {4}
    assert similar_sets.similar_sets(docs.limit(0), 3, 88).count() == 0


@pytest.mark.parametrize("sorted_at_once", [100_000, 3])
def test_repeated_passages_against_all_windows(docs, texts, sorted_at_once):
    words = [WORDS.findall((t or "").lower()) for t in texts]
    where = defaultdict(set)
    for d, w in enumerate(words):
        for i in range(len(w) - 49):
            where[tuple(w[i:i + 50])].add(d)
    covered = {(d, k) for d, w in enumerate(words) for i in range(len(w) - 49)
               if len(where[tuple(w[i:i + 50])]) > 1 for k in range(i, i + 50)}
    got = repeats.repeated_passages(docs, sorted_at_once=sorted_at_once).collect()
    found = {(r.doc_id, k) for r in got for k in range(r.first_word, r.end_word)}
    assert found == covered and covered and all(r.other_doc_id != r.doc_id for r in got)


def test_passages_between_different_documents_are_exact(spark):
    rng = random.Random(8)
    fresh = lambda k: [f"w{rng.randrange(9000)}" for _ in range(k)]
    passages, rows, expected = [fresh(n) for n in (50, 51, 57, 75, 300)], [], set()
    for i in range(60):
        words = fresh(rng.randrange(200))
        expected.add((i, len(words), len(words) + len(passages[i % 5])))
        rows.append((i, " ".join(words + passages[i % 5] + fresh(rng.randrange(1, 200)))))
    rows += [(100 + i, " ".join(fresh(150) + passages[3][:49] + fresh(10))) for i in range(5)]
    got = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in got} == expected


def test_all_copies_of_a_passage_in_a_document_are_found(spark):
    rng = random.Random(3)
    fresh = lambda k: [f"w{rng.randrange(9000)}" for _ in range(k)]
    passage, alone, words, expected = fresh(55), fresh(60), [], {(2, 20, 75)}
    for _ in range(13):
        words += fresh(7)
        expected.add((1, len(words), len(words) + 55))
        words += passage
    rows = [(1, " ".join(words)), (2, " ".join(fresh(20) + passage + fresh(9))), (3, " ".join(alone + fresh(5) + alone))]
    got = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in got} == expected


@pytest.mark.parametrize("seed", range(30))
def test_suffix_matches_equal_all_runs(seed):
    """Many variants of one text, so that the best partner of a run is often not the nearest suffix."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(160)]
    texts = [[w if rng.random() > 0.03 else rng.choice("xyz") for w in base[rng.randrange(30):]] for _ in range(25)]
    where = defaultdict(set)
    for d, t in enumerate(texts):
        for i in range(len(t) - 49):
            where[tuple(t[i:i + 50])].add(d)
    expected = {(d, k) for d, t in enumerate(texts) for i in range(len(t) - 49)
                if len(where[tuple(t[i:i + 50])]) > 1 for k in range(i, i + 50)}
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(25)), "text": [" ".join(t) for t in texts]})
    leads = pa.Table.from_batches(repeats._minimiser_rows(50)([batch])).column("lead").to_pylist()
    batch = batch.append_column("leads", pa.array([leads] * 25, pa.list_(pa.int64())))
    rows = pa.Table.from_batches(repeats._suffix_rows(50)([batch])).sort_by([("lead", "ascending"), ("doc_id", "ascending"), ("at", "ascending")])
    found = set()
    for match in repeats._match_rows(50)(rows.to_batches(max_chunksize=7)):
        for r in match.to_pylist():
            assert r["other"] != r["doc_id"]
            found |= {(r["doc_id"], k) for k in range(r["first_word"], r["end_word"])}
    assert found == expected


def test_leaks_with_replaced_words(spark):
    rng = random.Random(2)
    fresh = lambda k: [f"w{rng.randrange(5000)}" for _ in range(k)]
    item, other = fresh(30), fresh(20)
    changed = [w if i % 9 else "changed" for i, w in enumerate(item)]
    rows = [(0, fresh(50) + item), (1, fresh(9) + [w.upper() + "," for w in item]), (2, changed + fresh(40)), (3, fresh(200)), (4, item[:5]), (5, None), (6, [])]
    docs = spark.createDataFrame([(k, None if t is None else " ".join(t)) for k, t in rows], "key long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None)], "item_id long, text string")
    got = {r.key: r.item_id for r in decontaminate.find_leaks(docs, bench).collect()}
    assert got == {0: 7, 1: 7, 2: 7}
    assert decontaminate.find_leaks(docs.limit(0), bench).count() == decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_in_very_long_texts(spark, monkeypatch):
    rng = random.Random(6)
    fresh = lambda k: [f"w{rng.randrange(10**6)}" for _ in range(k)]
    item, short = fresh(100_000), fresh(15)
    excerpts = {at: item[at:at + 12] for at in (0, 240, 250, 256, 270, 99_988)}
    rows = [(at, " ".join(fresh(245) + part + fresh(9))) for at, part in excerpts.items()]
    rows += [(-1, " ".join(fresh(50_000) + short + fresh(50_000))), (-2, " ".join(fresh(100_000)))]
    docs = spark.createDataFrame(rows, "key long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short))], "item_id long, text string")
    found = sorted(decontaminate.find_leaks(docs, bench).collect())
    assert {r.key: r.item_id for r in found} == {**{at: 7 for at in excerpts}, -1: 8}
    monkeypatch.setattr(decontaminate, "BROADCAST_SEEDS", 0)
    assert sorted(decontaminate.find_leaks(docs, bench).collect()) == found


def test_leaked_excerpts_from_the_middle_of_an_item(spark):
    rng = random.Random(4)
    fresh = lambda k: [f"w{rng.randrange(5000)}" for _ in range(k)]
    item = fresh(59)
    rows = [(100 * n + at, " ".join(fresh(40) + item[at:at + n] + fresh(40))) for n in (8, 9, 10, 11, 12, 13, 16, 19) for at in (0, 20, 59 - n)]
    docs, bench = spark.createDataFrame(rows, "key long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.key: (r.equal_words, r.compared_words) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert set(got) == {key for key, _ in rows if key >= 1000}
    assert all(equal >= key // 100 and 100 * equal >= 80 * long for key, (equal, long) in got.items() if key < 1700)


def plain_counts(text):
    words = WORDS.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_quality_counts(spark, texts):
    odd = ["é ß\U0001f600 |x|", "a b c d e a b c d e a b c d e", "x\n\nx\n x\nx", "a b c d e f a b c d e g\x0bh\xa0i", "<p>#1 & %", "\n", "a b c d e\n" * 30]
    rows = [(i, t, None if i % 5 == 0 else "en", "s") for i, t in enumerate([*texts, *odd])]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, t, *_ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(t), t
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def shuffled_rows(plan):
    """Rows written by all shuffles of an executed plan."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


@pytest.mark.parametrize("groups", [quality.GROUPS, 1])
def test_common_words_without_a_shuffled_row_for_each_rare_word(spark, monkeypatch, groups):
    monkeypatch.setattr(quality, "GROUPS", groups)
    rng = random.Random(5)
    usual = [f"u{i}" for i in range(15)]
    rows = [(i if i % 7 else None, " ".join([w for k, w in enumerate(usual) if rng.random() < 0.9 - k / 40] + [f"r{i}x{k}" for k in range(60)]), "en", "s") for i in range(2000)]
    rows += [(1, "b a a", "fi", "s"), (1, "b a a", "fi", "s"), (2, "c b d", "fi", "s"), (3, None, "fi", "s"), (4, "", "sv", "s"), (5, "z z", None, "s"), (6, None, None, None)]
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        if lang:
            counts[lang].update(set((text or "").split()))
    docs = save(spark.createDataFrame(rows, SCHEMA).coalesce(2), "few_files")
    ran = []
    collect = type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda df: (collect(df), ran.append(df._jdf.queryExecution().executedPlan()))[0])
    for each in (3, 10):
        assert quality.common_words(docs, each) == sorted({w for c in counts.values() for w, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:each]})
    if groups > 1:  # a single group could hold a common word, so all words are counted
        assert sum(map(shuffled_rows, ran)) < len(counts["en"])
    assert quality.common_words(docs.where("lang is null")) == []


def test_quality_keeps_clean_text_only(spark):
    rng = random.Random(7)
    common = "the of and to in is that for it this".split()
    sentence = lambda: " ".join(rng.choice(common) if rng.random() < 0.4 else f"word{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(12))
    rows = [(i, ". ".join(sentence().capitalize() for _ in range(8)) + ".", "en", "s") for i in range(30)]
    rows.append((99, " ".join(f"{w}%%%$$$" for w in rows[3][1].split()), "en", "s"))
    got = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect() if not r.base_failed}
    assert got.pop(99) is False and got and all(got.values())


def test_mix_reaches_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", None]), rng.choice([0, 5, 50, 400])) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "key long, source string, size int")
    got = mixing.mix_sources(sizes, group_rows=40).collect()
    assert sorted((r.key, r.source, r.size) for r in got) == sorted(rows, key=lambda r: r[0])
    total, weight = Counter(), {"a": 5, "b": 2, "c": 1, None: 5}
    for _, s, n in rows:
        total[s] += n
    target, left, open_ = {}, 1.5 * sum(total.values()), set(total)
    while over := {s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * total[s]}:
        target |= {s: 2 * total[s] for s in over}
        left, open_ = left - sum(2 * total[s] for s in over), open_ - over
    target |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
    for s in total:
        mine = [r for r in got if r.source == s]
        assert mine[0].source_size == total[s] and abs(mine[0].target - target[s]) < 1e-6 * target[s]
        assert abs(sum(r.copies * r.size for r in mine) - target[s]) <= 800
        assert {r.copies for r in mine} <= {0, 1, 2}
    assert sorted(mixing.mix_sources(sizes.repartition(7), group_rows=40).collect()) == sorted(got)
    assert mixing.mix_sources(sizes.limit(0)).count() == 0


def test_shards_have_the_mixture(spark):
    rng = random.Random(4)
    rows = [(i // 2 if i % 50 else None, rng.choice(["a"] * 6 + ["b", "b", "c", None])) for i in range(2003)]
    got = sharding.interleave_shards(spark.createDataFrame(rows, "key long, source string"), 8, range_rows=100).collect()
    counts = Counter(r.shard for r in got)
    assert sum(counts.values()) == 2003 and max(counts.values()) - min(counts.values()) <= 1
    total = Counter(s for _, s in rows)
    for k in range(8):
        assert sorted(r.slot for r in got if r.shard == k) == list(range(counts[k]))
        for s, n in Counter(r.source for r in got if r.shard == k).items():
            assert abs(n - total[s] / 8) <= 2
    assert sharding.interleave_shards(spark.createDataFrame([], "key long, source string"), 8).count() == 0


def test_language_of_unseen_words(spark):
    rng = random.Random(5)
    parts = {"aa": ["ba", "bo", "ka", "the"], "zz": ["zu", "zi", "xö", "der"]}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(30))
    rows = [(i, text(lang), lang, "s") for i, lang in enumerate(["aa", "zz"] * 60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_language_model(docs.where("doc_id < 80"))
    odd = spark.createDataFrame([(900, None, "aa", "s"), (901, "12 %", None, "s"), (902, "", None, "s")], SCHEMA)
    got = {r.doc_id: r for r in language.identify_languages(docs.where("doc_id >= 80").union(odd), model).collect()}
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(got[i].lang_pred == rows[i][2] and 0 <= got[i].score <= 1 for i in range(80, 120))


def test_toxic_words_are_learned(spark):
    rng = random.Random(6)
    plain = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    rows = []
    for i in range(1400):
        bad = i % 4 == 0
        words = rng.sample(plain, 40) + ([rng.choice(["vilefool", "vilefoolish", "rotter"])] if bad else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i % 7 == 0), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, is_poor int, is_toxic int")
    chain = toxicity.fit_chain(table.where("doc_id < 1000"))
    odd = spark.createDataFrame([(9000, None), (9001, "")], "doc_id long, text string")
    scored = toxicity.score_toxicity(table.where("doc_id >= 1000").select("doc_id", "text").union(odd), chain).collect()
    right = sum((r.toxic >= 0.5) == (r.doc_id < 9000 and r.doc_id % 4 == 0) for r in scored)
    assert right >= 0.97 * len(scored), right
    assert all(r.toxic < 0.5 for r in scored if r.doc_id >= 9000)


def test_training_rows_are_bounded_with_many_copies(spark, monkeypatch):
    rows = [(i, f"text number {i % 10} with many copies", int(i % 3 == 0), int(i % 7 == 0)) for i in range(4000)]
    saved = []
    monkeypatch.setattr(toxicity, "save", lambda df, job: saved.append(save(df, job)) or saved[-1])
    toxicity.fit_chain(spark.createDataFrame(rows, "doc_id long, text string, is_poor int, is_toxic int"), training_rows=400)
    assert 300 < saved[0].count() < 500
    assert saved[0].select("text").distinct().count() == 10


def test_copies_of_a_text_share_a_fold(spark, monkeypatch):
    seen = []
    fit = toxicity.fit_logistic
    monkeypatch.setattr(toxicity, "fit_logistic", lambda x, y: seen.append({row.tobytes() for row in x}) or fit(x, y))
    words = [f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    texts = [" ".join(words[i:i + 8]) for i in range(40)]
    rows = [(i, texts[i % 40], i % 2, int(i % 40 < 20)) for i in range(400)]
    toxicity.fit_chain(spark.createDataFrame(rows, "doc_id long, text string, is_poor int, is_toxic int"), ["toxic"])
    everything, *folds = seen
    # Each text is left out of exactly one of the three fits with all of its copies.
    assert sorted(sum(text in fold for fold in folds) for text in everything) == [2] * len(everything)


def test_labels_of_a_bounded_sample(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "x") for i in range(900)] + [(3, "text 3", "x"), (None, "a", "x"), (901, None, "x")],
                                 "doc_id long, text string, is_toxic string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(905)] + [(4, 0, 0), (5, None, 1)], "doc_id long, quality int, toxic int")
    whole = toxicity.label_table(docs, labels).collect()
    assert len(whole) == 901 and all(r.text == f"text {r.doc_id}" and r.is_poor == 1 - r.doc_id % 2 for r in whole)
    assert 50 < toxicity.label_table(docs, labels, 100).count() < 170


def test_nothing_is_toxic_without_labels(spark):
    chain = toxicity.fit_chain(spark.createDataFrame([], "doc_id long, text string, is_poor int, is_toxic int"))
    scored = toxicity.score_toxicity(spark.createDataFrame([(1, "any text")], "doc_id long, text string"), chain).first()
    assert scored.toxic < 0.01


def plain_scores(model, text):
    """The scores of a text, word by word."""
    found = language.letter_runs(text.lower())
    total = sum(model.word_scores[model.words[w]] if w in model.words else model.unseen(w) for w in found)
    return model.languages[int(np.argmax(total))], float(np.max(np.exp(total - total.max()) / np.exp(total - total.max()).sum()))


def test_language_memory_and_plain_scoring(spark, monkeypatch):
    rng = random.Random(11)
    make = lambda letters, k: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(k))
    rows = [(i, make("abcd", 30), "aa") for i in range(90)] + [(i, make("cdwx", 30), "zz") for i in range(90, 180)]
    rows += [(i, make("pqrs", 30), "rare") for i in range(180, 184)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, make(letters, 400)) for i, letters in enumerate(["abcd", "cdwx", "abcdwx", "pqrs"] * 5)] + [(98, "½ ²"), (99, None)]
    docs = spark.createDataFrame(new, "doc_id long, text string")
    whole = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    monkeypatch.setattr(language, "REMEMBERED", 20)
    small = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    assert whole[98] == whole[99] == ("und", 0.0) and whole[3][0] == "rare"
    for i, text in new[:-2]:
        want = plain_scores(model, text)
        for found in (whole[i], small[i]):
            assert found[0] == want[0] and abs(found[1] - want[1]) < 1e-6


def test_rare_language_keeps_its_words(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_WORDS", 40)
    monkeypatch.setattr(language, "MAX_GRAMS", 40)
    monkeypatch.setattr(language, "LEAST_ENTRIES", 5)
    rows = [(i, " ".join(f"{a}{b}o" for a in "bcdfg" for b in "aeiu"), "common") for i in range(50)] + [(60, "yksi yksi kaksi kaksi", "rare")]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["common", "rare"] and {"yksi", "kaksi"} <= model.words.keys()


def test_no_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    found = language.identify_languages(docs.select("doc_id", "text"), language.fit_language_model(docs)).collect()
    assert {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}


def test_repeated_rows_reach_the_mix_target(spark):
    rows = [(i, f"some words of text {i}", "one source", "kept") for i in range(600)]
    docs = spark.createDataFrame(rows + rows, "doc_id long, text string, source string, key string")
    mixed = mixing.mix_documents(docs, share=0.5)
    assert mixed.columns == docs.columns and {r.key for r in mixed.collect()} == {"kept"}
    assert 595 <= mixed.count() <= 605


def test_quality_distances_in_five_languages(spark):
    rng = random.Random(21)
    rows = []
    for lang, letters in {"en": "abcdef", "fi": "kitlao", "de": "umnrst", "tr": "yzgölü", "es": "qpevio"}.items():
        common = ["".join(rng.choice(letters) for _ in range(3)) for _ in range(12)]
        for _ in range(30):
            found = [rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice(letters) for _ in range(6)) for _ in range(rng.choice([30, 250]))]
            rows.append((len(rows), " ".join(found).capitalize() + ".", lang, "s"))
    clean = len(rows)
    rows += [(clean + i, " ".join(f"#{rng.randrange(999)}%" for _ in range(60)), None, "junk") for i in range(3)] + [(900, rows[3][1], None, "s"), (901, None, "fi", "s")]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}

    by_lang = defaultdict(Counter)
    for _, text, lang, _ in rows:
        if lang:
            by_lang[lang].update(set((text or "").split()))
    common = sorted({w for c in by_lang.values() for w, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:quality.COMMON]})

    def histograms(text):
        words = (text or "").split()
        letters = "".join(words)
        kinds = [sum(c.islower() for c in letters), sum(c.isupper() for c in letters), sum(c.isdigit() for c in letters), sum(c in ".,;:!?'\"()-" for c in letters)]
        uses = [words.count(w) for w in common]
        share = lambda counts, total: np.array([*counts, total - sum(counts)]) / max(total, 1)
        return share(kinds, len(letters)), share(uses, len(words))

    def distance(p, q):
        middle = (p + q) / 2
        half = lambda x: sum(a * np.log2(a / m) for a, m in zip(x, middle) if a > 0)
        return np.sqrt(max(half(p) + half(q), 0) / 2)

    passed = [r for r in rows if r[2] and not got[r[0]].base_failed]
    references = {lang: [np.mean([histograms(r[1])[k] for r in passed if r[2] == lang], axis=0) for k in (0, 1)] for lang in by_lang}
    for i, text, *_ in rows:
        r, (chars, uses) = got[i], histograms(text)
        tried = [(distance(chars, c) if r.word_chars >= 100 else 0, distance(uses, w) if r.n_words >= 40 else 0) for c, w in references.values()]
        assert r.kept == (not r.base_failed and any(c <= quality.MAX_CHAR_DISTANCE and w <= quality.MAX_WORD_DISTANCE for c, w in tried)), i
        if r.n_words >= 40:
            assert any(abs(r.word_distance - w) < 1e-9 and abs(r.char_distance - c) < 1e-9 for c, w in tried)
    lost = [(got[i].n_words, got[i].base_failed, got[i].word_distance, got[i].char_distance) for i in range(clean) if not got[i].kept]
    assert len(lost) <= 3, lost
    assert got[900].kept and not any(got[clean + i].kept for i in range(3))
