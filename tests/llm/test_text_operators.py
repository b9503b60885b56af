"""Text operators against plain versions of what they compute, and on odd rows."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hortiflux.llm import language, mixing, packing, personal_data, severity, shingle_join, text_scoring

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def components(rows, width, percent):
    """Components by comparing all pairs."""
    sets = {}
    for key, text in rows:
        w = (text or "").encode().lower().split()
        sets[key] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    least = {k: k for k in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= (least[a], least[b]) != (m, m)
            least[a] = least[b] = m
    return {k: (len(s), least[k]) for k, s in sets.items()}


def test_similar_components_equal_all_pairs(spark):
    rng, rows = random.Random(5), []
    for size in (1, 2, 8, 12, 18, 20, 22, 25, 40, 90):
        base = [f"{rng.choice('abcdef')}{rng.randrange(90)}" for _ in range(size)]
        for _ in range(9):
            words = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = f"z{rng.randrange(50)}"
            rows.append((3 * len(rows) + 1, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for width, percent in ((3, 90), (1, 80)):
        got = {r[0]: (r[1], r[2]) for r in shingle_join.similar_components(docs, width, percent).collect()}
        assert got == components(rows, width, percent)


def test_long_lists_are_paired_in_parts(spark, monkeypatch):
    """Texts that share their only rare words but little else, among them two separate pairs of near copies."""
    monkeypatch.setattr(shingle_join, "_LIST", 3)
    rng = random.Random(6)
    texts = [[f"x{n}" for n in range(3)] + [f"{rng.choice('abc')}{rng.randrange(40)}" for _ in range(30)] for _ in range(25)]
    texts += [[*texts[3][:-1], "q"], [*texts[9][:-1], "q"]]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    got = {r[0]: (r[1], r[2]) for r in shingle_join.similar_components(spark.createDataFrame(rows, "doc_id long, text string"), 1, 60).collect()}
    assert got == components(rows, 1, 60) and got[25][1] == 3


def test_similar_components_of_odd_rows(spark, odd_docs):
    got = shingle_join.similar_components(odd_docs).collect()
    assert len(got) == 10
    assert {r["doc_id"]: r["component_id"] for r in got} == {k: k for k in range(1, 10)}
    assert {r["doc_id"] for r in got if r["n_shingles"] == 0} == {1, 2, 3}
    assert shingle_join.similar_components(odd_docs.limit(0)).count() == 0


def test_packing_holds_every_token_once(spark, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.tokenize(odd_docs, TOKENIZER, 2)
    texts = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["start"])):
        texts[r["doc_id"]].append(bytes(r["ids"]))
    for doc_id, text in {(r["doc_id"], r["text"]) for r in odd_docs.collect()} - {(7, "der Hund und die Katze")}:
        expected = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)
        assert b"".join(texts[doc_id]) == expected.tobytes()
    packed = packing.pack_documents(odd_docs, TOKENIZER, 2).collect()
    assert len(packed) == pieces.count()
    by_sequence = defaultdict(list)
    for r in packed:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert packing.pack_documents(odd_docs.limit(0), TOKENIZER, 2).count() == 0


def test_word_tokenizer_equals_whole_texts():
    tokenizer, rng = packing.WordTokenizer(TOKENIZER), random.Random(3)
    texts = ["".join(rng.choice("aé'.!B sÉ5 \n\t(x$×ªΣ|<") for _ in range(25)) for _ in range(3000)]
    assert tokenizer.encode(texts) == tokenizer.encode_each(texts)


def test_patterns_fill_sequences():
    histogram = {90: 1000, 70: 1000, 60: 900, 35: 2000, 256: 7, 3: 5}
    places, used = packing.plan_places(histogram), Counter()
    ends = {s: n for s, n in histogram.items()}
    for size, first, sequence, each in sorted(places, reverse=True):
        for rank in range(first, ends[size]):
            used[sequence + (rank - first) // each] += size
        ends[size] = first
    assert max(used.values()) <= 256
    assert sum(used.values()) == sum(s * n for s, n in histogram.items())
    assert len(used) <= 1.02 * sum(used.values()) / 256 + 2


def test_mix_reaches_capped_targets(spark, odd_docs):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randrange(1, 200)), source) for i, source in
            enumerate(rng.choices(["a", "b", "c", None], [60, 30, 9, 1], k=3000))]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["size"] == len(rows[r["doc_id"]][1].split()) or r["size"] == 1
        assert r["taken"] <= 3 * r["size"]
    # Weights 5, 2, 1, 5; shares above three times a source's size go to the others.
    weight, expected, capped = {"a": 5, "b": 2, "c": 1, None: 5}, {}, set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in capped)
        level = left / sum(w for s, w in weight.items() if s not in capped)
        over = {s for s in weight if s not in capped and weight[s] * level > 3 * size[s]}
        if not over:
            break
        capped |= over
    for s in weight:
        expected[s] = 3 * size[s] if s in capped else weight[s] * level
        assert math.isclose(target[s], expected[s], rel_tol=1e-9)
        assert abs(taken[s] - target[s]) <= 0.02 * target[s] + 5
    assert mixing.mix_sources(odd_docs).count() == 10
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_language_of_single_and_mixed_texts(spark, odd_docs):
    words = {"en": "the cat and dog went with this house there that".split(), "de": "der Hund und nicht die Katze ist schön über".split()}
    rng = random.Random(1)

    def text(lang, n):
        return " ".join(rng.choices(words[lang], k=n))

    labelled = spark.createDataFrame([(text(x, 40), x) for x in ("en", "de") for _ in range(40)], "text string, lang string")
    model = language.fit_languages(labelled)
    mixed = spark.createDataFrame([(1, text("en", 60) + " " + text("de", 30)), (2, text("de", 9))], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify_languages(mixed, model).collect()}
    assert got[1]["lang_pred"] == "en" and abs(got[1]["languages"]["de"] - 1 / 3) < 0.1
    assert got[2]["lang_pred"] == "de" and got[2]["score"] == 1
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(odd_docs, model).collect()}
    assert [odd[k] for k in (1, 2, 3, 8)] == ["und"] * 4 and odd[6] == "en" and odd[7] == "de"
    assert language.fit_languages(odd_docs.limit(0)).languages == []


def test_severity_orders_grades(spark, odd_docs):
    """Invented insults: one of them is grade 1, several are grade 2."""
    rng = random.Random(4)
    plain = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]
    rows = []
    for k in range(900):
        grade = k % 3
        rows.append((k, " ".join(rng.choices(plain, k=40) + ["blockhead!"] * (0, 1, 6)[grade]), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = severity.fit_severity(docs.select("doc_id", "text"), docs.where("doc_id < 600").selectExpr("doc_id", "explode(array(toxic, -1)) AS toxic"))
    assert model.thresholds[0] <= model.thresholds[1]
    got = {r["doc_id"]: r for r in severity.grade_severity(docs, model).collect()}
    assert sum(got[k]["grade"] == k % 3 for k in range(600, 900)) >= 285
    assert got[602]["severity"] > got[601]["severity"] > got[600]["severity"]
    assert severity.grade_severity(odd_docs, model).where("flagged").count() == 0
    assert severity.fit_severity(docs, docs.limit(0)) is None


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_sure_spans_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("a.@+-0123451 ()") for _ in range(rng.choice([5, 12, 30, 60])))
        plain = sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items())
                       for m in re.finditer(p, text) if personal_data._is_valid(kind, m[0]))
        assert plain == personal_data.sure_spans(text)


def test_personal_data_in_other_notations(spark, odd_docs):
    """All addresses and numbers are invented."""
    rng = random.Random(2)
    rows = [(k, f"call me +1 (555) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)} or mail a{k}@host.example, part 12 345 67 of 9.9.9.999")
            for k in range(300)]
    docs = spark.createDataFrame([*rows, (900, "phone (555) 321-4567 now"), (901, "in 1999 and 2004")], "doc_id long, text string")
    model = personal_data.fit_detector(docs)
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(docs, model).collect()}
    assert [s[0] for s in got[0]] == ["phone", "email"] and got[901] == []
    assert got[900] == [("phone", 6, 20)]
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact_documents(docs, model).collect()}
    assert redacted[900] == "phone [phone] now"
    assert personal_data.find_personal_data(odd_docs, model).where("size(spans) > 0").count() == 0
    assert personal_data.fit_detector(odd_docs.limit(0)) is None


def redact_all(spark, texts):
    """``texts`` redacted by a detector that learned from invented strict cases."""
    rng = random.Random(4)
    known = [(k, f"call +1 (555) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)} or mail a{k}@host.example about it") for k in range(300)]
    model = personal_data.fit_detector(spark.createDataFrame(known, "doc_id long, text string"))
    docs = spark.createDataFrame([(k, f"then they read {t} and went home") for k, t in enumerate(texts)], "doc_id long, text string")
    return [r["text"][len("then they read "):-len(" and went home")] for r in personal_data.redact_documents(docs, model).orderBy("doc_id").collect()]


def test_numbers_and_times_stay_whole(spark):
    """These pass the checks of phone or card numbers and addresses, but are none."""
    texts = ["1999 2000 2001", "1999 2000 2001 2002 2003", "open (at) 7.30", "1 234 567 890 EUR", "12 345 67 890 12 33", "part 4711-0815-123", "2021-03-04 12:30"]
    assert redact_all(spark, texts) == texts


def test_national_notations_are_found(spark):
    """All addresses and numbers are invented."""
    numbers = ["06 12 34 56 78", "030 1234567", "612 34 56 78", "0612345678"]
    cards = ["4111.1111.1111.1111", "3782_822463_10005"]
    assert redact_all(spark, [*numbers, *cards, "anna at host dot org"]) == ["[phone]"] * 4 + ["[card]"] * 2 + ["[email]"]


def test_scores_equal_counts_and_known_text_scores_higher(spark, small, odd_docs):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").union(odd_docs.where("doc_id < 4").select(F.col("doc_id") + 10**9, "text"))
    train = F.col("doc_id") % 5 != 0
    words = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for k, own in words.items() if k % 5 for w in own)
    tokens, types = sum(counts.values()), len(counts)
    held, base = 0.0, 0.0
    for r in text_scoring.score_texts(docs, train).collect():
        own = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), tokens)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (tokens + types + 1)) for w in own), rel_tol=1e-9)
        if r["doc_id"] % 5 == 0:
            held, base = held + r["score"], base + r["base_score"]
    assert base < held < 0
    assert text_scoring.score_texts(odd_docs.limit(0), F.lit(True)).count() == 0


def test_rates_are_tilted_by_size(spark):
    """Each source's rates are least(3, exp(m * size)) with the one m that meets its target, found here by halving."""
    sizes = {"up": [(1, 40), (7, 3), (300, 2)], "down": [(2, 9), (500, 4)], None: [(10, 10)], "full": [(4, 2), (9, 1)], "empty": [(0, 5)]}
    share = {"up": 1.7, "down": 0.2, None: 1.0, "full": 3.0, "empty": 1.0}
    groups = spark.createDataFrame([(s, a, n) for s, own in sizes.items() for a, n in own], "source string, size long, n long")
    total = {s: sum(a * n for a, n in own) for s, own in sizes.items()}
    targets = spark.createDataFrame([(s, t, float(t * share[s])) for s, t in total.items()], "source string, source_size long, target double")
    found = {(r["source"], r["size"]): r["rate"] for r in mixing.balanced_rates(groups, targets, 3).collect()}
    assert len(found) == 9 and found["empty", 0] == 0
    for source in ("up", "down", None, "full"):
        low, high = -50.0, 50.0
        for _ in range(200):
            m = (low + high) / 2
            taken = sum(n * a * min(3, np.exp(min(m * a, 9))) for a, n in sizes[source])
            low, high = (m, high) if taken < total[source] * share[source] else (low, m)
        for a, _ in sizes[source]:
            assert found[source, a] == pytest.approx(min(3, np.exp(min(high * a, 9))), rel=1e-5)
