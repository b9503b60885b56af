"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (octets, Luhn, digit counts) find the sure cases.
Generators with high recall then propose overlapping spans written in other
ways, such as ``name at host dot org`` or ``06 12 34 56 78``.  Per kind, boosted
trees judge these by format and context.  They learn from sure cases rewritten
in such notations and from harmless text that passes the same checks (years,
number columns, amounts, part numbers, times); a calibrated threshold selects
the spans to add.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflux.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SPACE = r"[ \u00a0\u202f]"
_AT_WORD, _DOT_WORD = r"(?i:at|@|arroba|arobase|ät)", r"(?i:dot|punkt|punto|point)"
_DOT = rf"(?: ?[(\[{{] ?(?:{_DOT_WORD}|\.) ?[)\]}}] ?| {_DOT_WORD} |\.)"
#: An at sign in words or brackets, and the host after it; the name before it is read backwards.
_AT_HOST = re.compile(rf"(?: ?[(\[{{] ?{_AT_WORD} ?[)\]}}] ?| {_AT_WORD} )([A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,8}})")
_NAME = re.compile(r"[\w.%+-]*\Z")
_LOOSE_IP = re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])")
_GAP = r"[ \u00a0\u202f()./_\u2013-]{1,3}"
_NUMBERS = re.compile(rf"[0-9]++(?:{_GAP}[0-9]++)*+")
_NUMBER_BEFORE, _NUMBER_AFTER = re.compile(rf"([0-9]+){_GAP}\Z"), re.compile(rf"[,:]?(?:{_GAP})?([0-9]+)")
_GROUP = re.compile(r"[0-9]+")
_YEAR = re.compile(r"(?:19|20)[0-9]{2}")
_UNIT = re.compile(r"[€$£%]|\b(?:EUR|USD|GBP|CHF|kg|km)\b")
_ENDINGS = frozenset("com org net edu gov info biz eu de fr es uk ch nl pt pl us io example test".split())
_LEAST_INVENTED = 6_000  # spans to learn from, however few the texts
_CUES = (re.compile(r"(?i)mail|contact|kontakt|write|schreib|correo|courriel"), re.compile(r"(?i)\bip\b|host|server|addr"),
         re.compile(r"(?i)card|visa|credit|pay|karte|carte|tarjeta"), re.compile(r"(?i)phone|tel|call|mobile|fax|handy|ruf|appel|móvil|llam"))


def _luhn(digits: str) -> bool:
    doubled = sum(int(d) for c in digits[-2::-2] for d in str(2 * int(c)))
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _is_valid(kind: str, span: str) -> bool:
    """The check on a span's digits that decides after its pattern has matched."""
    if kind == "email":
        return True
    if kind == "ip":
        parts = [p.lstrip("0") for p in re.findall(r"[0-9]+", span)]  # int() refuses thousands of digits
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    digits = "".join(_DIGIT.findall(span))
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ signs, in time linear in the text."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def sure_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all spans that the strict patterns match and the checks pass; kind indexes KINDS."""
    spans = [(s, 0, e) for s, e in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        spans += [(m.start(), k, m.end()) for k, pattern in ((1, _IP), (2, _CARD), (3, _PHONE))
                  if k < 3 or "+" in text for m in pattern.finditer(text) if (k != 2 or m.end() - m.start() >= 12) and _is_valid(KINDS[k], m[0])]
    return sorted(spans)


def proposed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything that passes its kind's check and might be personal data in another notation.

    Proposals may overlap: in a row of numbers, every run of whole numbers with a
    plausible count of digits is proposed.
    """
    spans = []
    for at in _AT_HOST.finditer(text):
        name = _NAME.search(text[max(0, at.start() - 64):at.start()])[0]
        if name:
            spans.append((at.start() - len(name), 0, at.end()))
    if not _DIGIT.search(text):
        return spans
    spans += [(m.start(), 1, m.end()) for m in _LOOSE_IP.finditer(text) if _is_valid("ip", m[0])]
    for row in _NUMBERS.finditer(text):
        if row.end() - row.start() < 9:
            continue
        groups = [m.span() for m in _GROUP.finditer(text, row.start(), row.end())]
        for i, (start, _) in enumerate(groups):
            start -= text[max(0, start - 1):start] == "("
            start -= text[max(0, start - 1):start] == "+"
            digits = 0
            for begin, end in groups[i:]:
                digits += end - begin
                if digits > 19:
                    break
                spans += [(start, k, end) for k in (2, 3) if digits >= 9 and _is_valid(KINDS[k], text[start:end])]
    return sorted(spans)


def span_features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of a proposed span."""
    span, before, after = text[start:end], text[max(0, start - 30):start], text[end:end + 20]
    context = [before[-1:].isalnum(), after[:1].isalnum(), bool(_CUES[kind].search(before))]
    if kind == 0:
        at = _AT_HOST.search(span)
        name, host = span[:at.start()], at[1]
        labels = re.findall(r"[A-Za-z0-9-]+", host)
        return [*context, any(c in "([{" for c in at[0][:2]), bool(re.search(_DOT_WORD, host)), labels[-1].isalpha(), labels[-1].lower() in _ENDINGS,
                sum(c.isdigit() for c in host), len(labels), len(host), len(name), any(not c.isalpha() for c in name)]
    groups = _GROUP.findall(span)
    sizes = [len(g) for g in groups]
    gaps = _GROUP.split(span)[1:-1]
    left, right = _NUMBER_BEFORE.search(before[-20:]), _NUMBER_AFTER.match(after)
    return [*context, sum(sizes), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1], sizes.count(2), sizes.count(3), sizes.count(4),
            int(groups[0][0]), groups[0][:2] == "00", sum(bool(_YEAR.fullmatch(g)) for g in groups), len(set("".join(groups))), len(set(gaps)),
            *("".join(gaps).count(c) for c in ".-/ "), "(" in span, span[0] == "+",
            len(left[1]) if left else 0, len(right[1]) if right else 0, bool(_UNIT.search(before[-5:] + " " + after[:6]))]


def _grouped(digits: str, sizes: tuple[int, ...], gap: str) -> str:
    """``digits`` cut into groups; what is left over joins the last one."""
    ends = [sum(sizes[:k]) for k in range(len(sizes))]
    return gap.join(digits[a:b] for a, b in zip(ends, [*ends[1:], None]))


def _made_up(kind: int, rng: random.Random) -> str:
    """An invented span in its strict notation."""
    if kind == 0:
        first, last, host = ("".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(3))
        return f"{first}{rng.choice(['', '', '.' + last, str(rng.randrange(100))])}@{host}.{rng.choice(sorted(_ENDINGS))}"
    if kind == 1:
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == 3:
        return f"+{rng.randrange(10 ** 10, 10 ** 11)}"
    body = rng.choice([f"3{rng.randrange(10 ** 13):013d}", *[f"{rng.choice('3456')}{rng.randrange(10 ** 14):014d}"] * 2])
    return next(body + d for d in "0123456789" if _luhn(body + d))


def _rewritten(kind: int, span: str, rng: random.Random) -> str:
    """A sure span in one of the other notations that people use."""
    if kind == 0:
        name, host = span.rsplit("@", 1)
        left, right = rng.choice(["()", "[]", "{}", "  "])
        at = rng.choice(["at", "AT", "at", "arroba"]) if left == " " else rng.choice([" {}at{} ", "{}at{}", " {}@{} "]).format(left, right)
        dots = [" dot ", " punto ", " punkt "] if left == " " else [".", ".", f" {left}dot{right} ", f"{left}.{right}", " dot "]
        if left == " " and not name.isalpha():
            dots += [".", ".", "."]
        return name + (f" {at} " if left == " " else at) + host.replace(".", rng.choice(dots))
    digits = "".join(_DIGIT.findall(span))
    if kind == 1:
        return span.replace(".", rng.choice(["[.]", "(.)", " [.] ", "[dot]", " dot ", "(dot)"]))
    if kind == 2:
        return _grouped(digits, (4, 6, 5) if len(digits) == 15 else rng.choice([(4, 4, 4, 4), (4, 4, 4, 4), (4, 4, 4, 4), (8, 8), (16,)]), rng.choice([".", "/", "_", " - ", "  ", " / "]))
    own, gap = digits[-9:], rng.choice("  .-/")
    mobile = rng.choice("679") + own[1:]
    trunk = "0" + rng.choice("123456789") + own[1:]
    area = rng.choice("23456789") + own
    return rng.choice([
        _grouped(trunk, (2, 2, 2, 2, 2), gap), _grouped(trunk, (2, 2, 2, 2, 2), " "), trunk, _grouped(trunk, rng.choice([(3, 7), (4, 6), (5, 5), (3, 3, 4), (4, 3, 3)]), gap),
        _grouped(trunk + rng.choice(["", "4", "81"]), rng.choice([(3, 8), (4, 7), (3, 4, 4), (3, 3, 2, 2)]), gap), f"({trunk[:3]}) {trunk[3:]}",
        _grouped(mobile, (3, 2, 2, 2), gap), _grouped(mobile, (3, 3, 3), gap), _grouped(area, (3, 3, 4), gap), f"({area[:3]}) {area[3:6]}-{area[6:]}",
        f"00{rng.choice(['33', '34', '49', '44'])} {_grouped(own, rng.choice([(1, 2, 2, 2, 2), (2, 7), (3, 2, 2, 2), (3, 6)]), gap)}",
        f"+{rng.choice(['33', '34', '49', '44'])} {_grouped(own, rng.choice([(2, 7), (3, 6)]), '/')}", span, f"+1 ({area[:3]}) {area[3:6]}-{area[6:]}"])


def _harmless(kind: int, rng: random.Random) -> str:
    """Invented text that is no personal data although parts of it may pass the check of ``kind``."""
    def number(size: int) -> str:
        return str(rng.randrange(10 ** (size - 1), 10 ** size))

    def day() -> str:
        return f"{rng.randint(1, 28):02d}"

    if kind == 0:
        word = rng.choice(["look", "open", "shop", "starts", "was", "arrived", "read", "offen", "abierto", "ouvert"])
        at = rng.choice([" at ", " at ", " (at) ", " [at] ", " @ ", " (@) "])
        time = f"{rng.randrange(24)}.{rng.choice(['00', '15', '30', '45'])}"
        return word + rng.choice([at + time, at + number(2) + "." + number(2), " at home.Then", " at the dot on", " at this point in", " at page.example", " at news.com"])
    if kind == 1:
        return rng.choice(["[.]", "(.)", " dot "]).join(str(rng.randrange(1, 30)) for _ in range(rng.randint(5, 9)))
    gap, year = rng.choice(["  ", " - ", "/", "."] if kind == 2 else [" ", " ", "-", "/", ".", "  "]), rng.randrange(1900, 2080)
    step, size = rng.choice([1, 1, 2, 5, 10]), rng.randint(1, 6)
    dates = [rng.choice([f"{day()}.{day()}.{year}", f"{year}-{day()}-{day()}", f"{day()}/{day()}/{year}"]) for _ in range(rng.randint(2, 4))]
    return rng.choice([
        gap.join(str(year + step * k) for k in range(rng.randint(3, 8))), gap.join(str(rng.randrange(1900, 2080)) for _ in range(rng.randint(3, 8))),
        gap.join(number(size) for _ in range(rng.randint(3, 14))), gap.join(number(rng.randint(1, 5)) for _ in range(rng.randint(4, 14))),
        rng.choice([" ", "  "]).join(f"{number(rng.randint(1, 3))}.{number(2)}" for _ in range(rng.randint(3, 8))),
        f"{number(rng.randint(1, 3))}{gap}{gap.join(f'{rng.randrange(1000):03d}' for _ in range(rng.randint(2, 4)))} {rng.choice(['EUR', '€', '$', 'kg'])}",
        number(rng.randint(9, 16)), f"{number(4)}-{number(4)}-{number(rng.randint(2, 5))}", f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}",
        rng.choice([" ", " - "]).join(dates), f"{dates[0]} {day()}:{day()}", f"{rng.choice('abcdef')}0{number(rng.randint(8, 12))}{rng.choice('abcdef')}",
        _grouped(number(16), (4, 4, 4, 4), gap)])


def training_cases(text: str, invented: int = 1) -> list[tuple[int, float, list[float]]]:
    """(kind, 1 for personal data or 0, features) of proposals in rewritten pieces of ``text``.

    Sure spans, and ``invented`` ones at random places, are written in other
    notations, some with a further span beside them; harmless text stands in the same places.  Of every piece, a
    proposal is right if it is exactly the rewritten span.
    """
    rng, cases, sure = random.Random(zlib.crc32(text.encode())), [], sure_spans(text)
    places = [(s, k, e, text[s:e], (1, 1, 0)) for s, k, e in rng.sample(sure, min(len(sure), 8))]
    for _ in range(invented):
        blank = text.find(" ", rng.randrange(len(text)))
        at, kind = blank + 1 if blank >= 0 else 0, rng.choice((0, 0, 1, 2, 2, 3, 3))
        places.append((at, kind, max(at - 1, 0), _made_up(kind, rng), (1, 0, 0)))
    for start, kind, end, span, labels in places:
        for label in labels:
            piece = _rewritten(kind, span, rng) if label else _harmless(kind, rng)
            left, right = (_made_up(rng.choice((2, 3)), rng) if label and rng.random() < 0.2 else "" for _ in range(2))
            before = text[max(0, start - 30):start] + (left and left + " ")
            shown = before + piece + (right and " " + right) + text[end:end + 20]
            own = (len(before), kind, len(before) + len(piece))
            found = [p for p in proposed_spans(shown) if p[0] < own[2] and own[0] < p[2]]
            wrong = [p for p in found if p != own or not label]
            chosen = [own] * (label and own in found) + rng.sample(wrong, min(len(wrong), 2))
            cases += [(p[1], float(label and p == own), span_features(shown, *p)) for p in chosen]
    return cases


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of depth three that ask one question per level, and the score from which a span is accepted."""

    trees: list[tuple[list[tuple[int, float]], np.ndarray]]
    accept: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        for questions, leaves in self.trees:
            total += leaves[_leaf(features, questions)]
        return total


def _leaf(features: np.ndarray, questions: list[tuple[int, float]]) -> np.ndarray:
    leaf = np.zeros(len(features), np.int64)
    for column, threshold in questions:
        leaf = 2 * leaf + (features[:, column] > threshold)
    return leaf


def boost_trees(features: np.ndarray, labels: np.ndarray, rounds: int = 30, depth: int = 3,
                rate: float = 0.3) -> list[tuple[list[tuple[int, float]], np.ndarray]]:
    """Gradient boosting with the logistic loss; leaves take regularised Newton steps."""
    cuts = [(c, t) for c in range(features.shape[1]) for t in np.unique(np.quantile(features[:, c], np.linspace(0, 1, 17)))[:-1]]
    trees, score = [], np.zeros(len(labels))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = labels - p, p * (1 - p)
        questions: list[tuple[int, float]] = []
        for _ in range(depth if cuts else 0):
            def gain(cut: tuple[int, float]) -> float:
                leaf = _leaf(features, [*questions, cut])
                return float(np.sum(np.bincount(leaf, gradient) ** 2 / (np.bincount(leaf, curvature) + 1)))
            questions.append(max(cuts, key=gain))
        leaf = _leaf(features, questions)
        size = 1 << len(questions)
        leaves = rate * np.bincount(leaf, gradient, size) / (np.bincount(leaf, curvature, size) + 1)
        trees.append((questions, leaves))
        score += leaves[leaf]
    return trees


def fit_detector(docs: DataFrame, sample: int = 20_000, precision: float = 0.98, most_spans: int = 20_000) -> list[BoostedTrees] | None:
    """Learn, per kind, to judge proposals from about ``sample`` texts, chosen by a hash of the text.

    The cases are those of :func:`training_cases`; at most ``most_spans``, in hash
    order, are used.  On a third of them each kind's threshold is set where
    ``precision`` is reached; a kind without such a threshold accepts nothing.
    None without texts.
    """
    texts = docs.select("text").where("text != ''")
    total = texts.count()
    if not total:
        return None

    invented = -(-_LEAST_INVENTED // total)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [[float(kind), label, *map(float, features)] for text in batch.column("text").to_pylist()
                    for kind, label, features in training_cases(text, invented)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], names=["case"])

    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(min(1.0, sample / total) * (1 << 20)))
    cases = [r["case"] for r in chosen.mapInArrow(learn, "case array<double>").orderBy(F.xxhash64("case"), "case").limit(most_spans).collect()]
    return [_fit_kind([c[1:] for c in cases if c[0] == kind], precision) for kind in range(len(KINDS))]


def _fit_kind(cases: list[list[float]], precision: float) -> BoostedTrees:
    table = np.array(cases)
    held = np.arange(len(table)) % 3 == 0
    if not held[1:].any():
        return BoostedTrees([], np.inf)
    model = BoostedTrees(boost_trees(table[~held, 1:], table[~held, 0], rounds=60), np.inf)
    scores = model.scores(table[held, 1:])
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(table[held, 0][order]) / np.arange(1, len(order) + 1)
    last_of_equals = np.append(np.diff(scores[order]) != 0, True)
    good = np.flatnonzero((right >= precision) & last_of_equals)
    return BoostedTrees(model.trees, max(scores[order][good[-1]], 0.0)) if len(good) else model


def find_spans(text: str, model: list[BoostedTrees] | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The sure spans and the added ones, which overlap no other span; of overlapping proposals the best is added."""
    sure = sure_spans(text)
    proposals = proposed_spans(text) if model else []
    accepted = []
    for kind in {p[1] for p in proposals}:
        own = [p for p in proposals if p[1] == kind]
        scores = model[kind].scores(np.array([span_features(text, *p) for p in own], float))
        accepted += [(start - end, -score, start, kind, end) for (start, _, end), score in zip(own, scores) if score >= model[kind].accept]
    added: list[tuple[int, int, int]] = []
    if accepted:
        taken: list[tuple[int, int]] = []
        for start, _, end in sure:
            if taken and start < taken[-1][1]:
                taken[-1] = (taken[-1][0], max(end, taken[-1][1]))
            else:
                taken.append((start, end))
        for _, _, start, kind, end in sorted(accepted, key=lambda a: (a[1], a[0])):
            at = bisect_left(taken, (end,))
            if at == 0 or taken[at - 1][1] <= start:
                taken.insert(at, (start, end))
                added.append((start, kind, end))
    return sure, sorted(added)


def _span_array(spans: list[list[tuple[int, int, int]]]) -> pa.Array:
    flat = [s for own in spans for s in own]
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum([len(s) for s in spans])]), pa.int32()),
        pa.StructArray.from_arrays([pa.array([KINDS[s[1]] for s in flat], pa.string()), pa.array([s[0] for s in flat], pa.int64()),
                                    pa.array([s[2] for s in flat], pa.int64())], names=["kind", "start", "end"]))


def find_personal_data(docs: DataFrame, model: list[BoostedTrees] | None, key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: ``key``, sure_spans and spans (sure and added), arrays of
    (kind, start, end) by start, then kind; positions count code points, end exclusive.

    A null or empty text has no spans; equal texts have equal spans; only ``key``
    and text are read.
    """
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    schema = docs.select(F.col(key), F.lit(None).cast(spans).alias("sure_spans"), F.lit(None).cast(spans).alias("spans")).schema

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_spans(t or "", model) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(key), _span_array([s for s, _ in found]),
                                              _span_array([sorted(s + a) for s, a in found])], names=[key, "sure_spans", "spans"])

    return docs.select(key, "text").mapInArrow(find, schema)


def redact_text(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Replace every span by its kind in brackets; overlapping spans are replaced together."""
    pieces, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            pieces += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redact_documents(docs: DataFrame, model: list[BoostedTrees] | None) -> DataFrame:
    """``docs`` with all personal data in text replaced by ``[email]``, ``[ip]``, ``[card]`` or ``[phone]``."""
    at = docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for text in batch.column(at).to_pylist():
                sure, added = find_spans(text or "", model)
                texts.append(redact_text(text, sure + added) if sure or added else text)
            columns = list(batch.columns)
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(redact, docs.schema)
