"""Document operators against brute force, on small invented texts with odd rows among them."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import lines, minhash, mixing, neighbours, ngram_join, pii, quality, toxicity
from strata.llm.components import components
from strata.llm.linking import candidates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n ", "a", "a b", "a b c a b c", "a a a a a", "x\n\n\nx\n y\nx", " é|é <b>\t\x0b q"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, doc string, n_words string"


def documents(spark, texts):
    """Documents whose extra columns are named like ones that the operators make."""
    rows = [(i, t, [None, "en"][i % 2], [None, "s1", "s2"][i % 3], len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def grams(text, n):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("groups,n,percent", [(ngram_join.similar_groups, 3, 90), (ngram_join.similar_groups, 5, 80),
                                              (minhash.near_duplicates, 3, 85)])
def test_similar_groups_equal_brute_force(spark, groups, n, percent):
    rng = random.Random(n)
    texts = ODD_TEXTS + ["A b"]
    for _ in range(12):
        base = prose(rng, rng.choice([4, 20, 60, 300])).split()
        for _ in range(rng.randint(1, 8)):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 60))):
                own[rng.randrange(len(own))] = f"v{rng.random()}"
            texts.append(" ".join(own))
    sets = [grams(t, n) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
             groups(documents(spark, texts), n, percent).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_one_of_few_signatures(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for size in [*range(1, 60), *range(60, 2000, 37)]:
        whole = rng.integers(0, 2**64, size, np.uint64, endpoint=False)
        least = -(-size * percent // 100)  # as few n-grams as a similar set can have
        rest = rng.permutation(whole)
        shared = -(-2 * percent * size // (100 + percent))  # the same size, as few in common as similar sets can have
        other = np.append(rest[:shared], rng.integers(0, 2**64, size - shared, np.uint64, endpoint=False))
        sets += [whole, rest[:least], other]
    grams = [np.sort(s) for s in sets]
    doc, key = ngram_join.signatures(np.concatenate(grams), np.cumsum([0, *map(len, grams)]), percent)
    found = [set(key[doc == i].tolist()) for i in range(len(sets))]
    assert all(found[i] & found[i + 1] and found[i] & found[i + 2] for i in range(0, len(sets), 3))
    assert len(key) < 1.5 * sum(len(s) * (100 - percent) / percent + 1 for s in sets)


def test_large_groups_of_edited_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.linking.BLOCK_SETS", 16)  # so that small groups are dealt over many blocks
    rng = random.Random(3)
    texts = []
    for _ in range(2):
        base = prose(rng, 80, 10**6).split()
        for _ in range(90):  # up to four edits: many copies are too far from the text they come from, but not from others
            own, shared = list(base), rng.randrange(3)
            for k in range(rng.randrange(5)):
                own[20 * k + shared] = f"edit{k}" if rng.random() < 0.7 else f"own{rng.random()}"
            texts.append(" ".join(own))
    sets = [grams(t, 3) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 10
    rows = ngram_join.similar_groups(documents(spark, texts), 3, 90).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))


def test_repeated_and_null_ids_of_similar_texts(spark):
    a, b = prose(random.Random(1), 50), prose(random.Random(2), 50)
    rows = spark.createDataFrame([(5, a), (5, b), (3, a + " x"), (9, b), (None, a), (None, a), (7, None)], "doc_id long, text string")
    got = sorted(map(repr, ((r["doc_id"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(rows).collect())))
    assert got == sorted(map(repr, [(5, 3, False)] * 2 + [(3, 3, True), (9, 3, False), (7, 7, True)] + [(None, None, True)] * 2))


def test_a_chain_of_related_sets_is_not_compared_all_with_all(spark):
    held = spark.createDataFrame([(i, [i, i + 1]) for i in range(300)] * 2, "content long, keys array<long>")
    assert candidates(held).count() <= 300


def test_components_of_chains_stars_and_single_edges(spark):
    rng = random.Random(5)
    ids = rng.sample(range(-500, 5000), 300)
    edges = list(zip(ids[:150], ids[1:150])) + [(ids[150], i) for i in ids[150:250]] + [(ids[260], ids[261]), (None, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges * 2, "a long, b long")).collect()}
    groups = ids[:150], ids[150:250], ids[260:262]
    assert got == {i: min(group) for group in groups for i in group}


def test_later_repeats_of_lines_go(spark):
    shared, other = prose(random.Random(1), 12), prose(random.Random(2), 6)
    texts = [f"first\n{shared}\nend", f"{shared}  \nown line", None, "", f"{other}\nx\n{other}", f"{other}\nx\n{other}", "own line"]
    rows = lines.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["text"], r["lines_dropped"]) for r in rows] == [
        (texts[0], 0), ("own line", 1), (None, 0), ("", 0), (texts[4], 0), ("", 3), ("own line", 0)]


def test_repeated_runs_end_with_their_short_lines(spark):
    long, short = prose(random.Random(1), 12), prose(random.Random(2), 4)
    texts = [f"{long}\n{short}\n{prose(random.Random(3), 15)}", f"{short}\n{long}\n{short}\nyours\n{prose(random.Random(4), 15)}",
             f"x\n{long}\n{short}\n\nyours\ny", short]
    rows = lines.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    # The third text repeats one line more of the second than of the first.
    assert [r["text"] for r in rows] == [texts[0], f"{short}\nyours\n{prose(random.Random(4), 15)}", "x\ny", short]


def test_repeated_runs_equal_brute_force(spark):
    rng = random.Random(9)
    texts = ["\n".join(rng.choice(["", "a", "b c", "d e f", "g h i j k", "l m n o p q r s t u v"]) for _ in range(rng.randint(1, 12)))
             for _ in range(60)]
    seen, expected = set(), []
    for text in texts:
        whole = text.split("\n")
        full, gone = [n for n, line in enumerate(whole) if line], set()
        for a in range(len(full)):
            runs = [(full[a:b], tuple(whole[n] for n in full[a:b])) for b in range(a + 1, len(full) + 1)]
            runs = [(places, run) for places, run in runs if len(" ".join(run).split()) >= 10]
            gone |= {n for places, run in runs if run in seen for n in range(places[0], places[-1] + 1)}
            seen |= {run for _, run in runs}
        expected.append([whole[n] for n in full if n not in gone])
    rows = lines.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[line for line in r["text"].split("\n") if line] for r in rows] == expected


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [prose(rng, rng.randint(1, 900)) for _ in range(120)]
    docs = documents(spark, texts)
    rows = mixing.words_taken(docs).collect()
    assert sorted(rows) == sorted(mixing.words_taken(docs.repartition(5)).collect())
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    weights = {1: 5, 2: 2, 0: 1}  # sources s1, s2 and null, in this order
    for k, weight in weights.items():
        own = [r for r in rows if r["doc_id"] % 3 == k]
        assert own[0]["target"] == pytest.approx(total * weight / 8) and own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2 * mixing.BLOCK_WORDS
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r["doc_id"]: len(WORD.findall(r["text"])) for r in mixed.collect()} == {r["doc_id"]: r["taken"] for r in rows if r["taken"]}


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "key string, size long")
    targets = {r["key"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets == {"a": 30.0, "b": pytest.approx(1980 * 2 / 3), "c": pytest.approx(1980 / 3)}


def test_statistics_equal_brute_force_and_junk_is_rejected(spark):
    def brute(text):
        text = text or ""
        words, seen, repeated = WORD.findall(text), set(), 0
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        for line in text.split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)

    rng = random.Random(7)
    texts = ODD_TEXTS + [prose(rng, rng.randint(60, 400)) for _ in range(150)]
    texts += [" ".join(w + "***" for w in prose(rng, 100).split()) for _ in range(5)]
    rows = {r["doc_id"]: r for r in quality.judged(documents(spark, texts)).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {i: tuple(r[n] for n in names) for i, r in rows.items()} == {i: brute(t) for i, t in enumerate(texts)}
    assert [i for i, r in rows.items() if r["kept"]] and {i for i, r in rows.items() if r["kept"]} == set(range(9, 159))


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16)).round(1)
    vectors[100:160] = vectors[100]  # a common vector, whose copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(600, None), (620, [0.0] * 16), (640, [float("nan")] * 16), (660, [1.0, None] * 8), (680, [1.0])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), 20, certainty=0.999, block_rows=200).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        expected = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != q][:20]
        own = sorted(r for r in found if r["query_id"] == q)
        assert [r["rank"] for r in own] == [*range(1, 21)] and all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in own)
        hits += len({r["vec_id"] for r in own} & set(expected))
    assert {r["query_id"] for r in found} == set(range(0, 600, 20)) and hits >= 0.97 * 600


def test_one_very_long_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 16))
    vectors[7] *= 1000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), 20).collect()
    own = {(r["query_id"], r["vec_id"]) for r in found}
    expected = {(q, int(i)) for q in range(0, 6000, 20) for i in [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20]}
    assert len(own) == len(expected) and len(own & expected) >= 0.99 * len(expected)


def test_formatted_and_contextual_identifiers(spark):
    # All addresses, numbers and keys here are made up for the test.
    text = "é a@b.c+x@y.zz 1.2.3.4.5.6.7.8 300.1.1.1 x 4111 1111 1111 1111, +1 (555) 010-9999 @q a@b"
    assert pii.formatted(text) == [("email", 2, 7), ("email", 7, 14), ("ip", 15, 22), ("ip", 23, 30), ("card", 43, 62), ("phone", 64, 81)]
    texts = [f"write to ada{i}@mail.example now" for i in range(9)] + [f"write to K{i}7731X{i} now" for i in range(3)]
    rows = pii.span_digest(pii.personal_data(documents(spark, texts + [None, "", "in 1999 only"]))).orderBy("doc_id").collect()
    assert [r["n_email"] for r in rows] == [1] * 9 + [0] * 6 and [r["n_found"] for r in rows] == [0] * 9 + [1] * 3 + [0] * 3
    assert rows[0]["spans"] == "email:9:26" and rows[10]["spans"] == "id:9:17" and rows[12]["spans"] == ""


def test_toxicity_learns_a_pair_of_terms(spark):
    rng = random.Random(11)
    rows = []
    for i in range(1600):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = prose(rng, 30, 50).split() + ["Fool!"] * insult + ["neighbours,"] * group  # invented stand-ins
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.filter("doc_id < 1200").select("doc_id", "toxic"), "toxic")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(table, model, ["doc_id"]).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(y) for i, _, y in rows[1200:]]) > 0.97
    odd = toxicity.score(documents(spark, ODD_TEXTS), model, ["doc_id"]).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in odd)


def test_toxicity_learns_terms_that_say_nothing_alone(spark):
    rng = random.Random(12)
    rows = []
    for i in range(1600):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        rows.append((i, " ".join(prose(rng, 30, 50).split() + ["left"] * a + ["right"] * b), int(a == b)))  # invented stand-ins
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.filter("doc_id < 1200").select("doc_id", "toxic"), "toxic")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(table, model, ["doc_id"]).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(y) for i, _, y in rows[1200:]]) > 0.97


def test_toxicity_counts_terms_outside_the_sample(spark):
    rng = random.Random(13)
    # Forty invented insults, each in ten documents: most are not in a sample of about 60.
    rows = [(i, prose(rng, 20, 50) + (f" insult{i % 40}" if i < 400 else ""), int(i < 400)) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"), "toxic", max_docs=60)
    asked = spark.createDataFrame([(i, prose(rng, 20, 50) + (f" insult{i}" if i < 40 else "")) for i in range(80)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(asked, model, ["doc_id"]).collect()}
    assert min(scores[i] for i in range(40)) > max(scores[i] for i in range(40, 80))


def test_no_documents_give_no_rows(spark):
    none = documents(spark, [])
    results = [ngram_join.similar_groups(none), minhash.near_duplicates(none), lines.without_repeated_lines(none), mixing.words_taken(none),
               mixing.mixed_documents(none), quality.judged(none), pii.personal_data(none)]
    assert [r.count() for r in results] == [0] * len(results)
