"""Personal data in texts: patterns, and a skip-chain random field that carries their labels to further mentions.

Patterns with a checksum or range test find e-mail addresses, IP addresses,
card numbers and phone numbers. People often repeat such data in a form that
no pattern allows: a phone number without its country code, an address cut
short. So the words with digits or an @ of a text form a conditional random
field. Neighbouring words are linked, and so are distant ones that look alike;
labels of the found spans spread over these links by loopy belief propagation,
and words that end up almost certainly labelled become spans, too. So do words
whose own shape is telling enough, in texts without any found span as well.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only start where a number starts, which keeps long runs of digits cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++")

#: How far the label of a word of this shape can be told from its shape alone: rows are none and KINDS, columns _shape().
#: Fitted by :func:`fit` on 1,500 texts.
SHAPE_WEIGHTS = np.array([
    [1.3, -0.5, 2.3, -1.0, -2.3, -1.0, -0.8],
    [0.0, 3.4, -1.2, -2.0, 1.8, -0.5, -0.5],
    [-1.0, -2.0, -0.1, 0.4, 3.6, -0.8, -0.6],
    [-1.3, -0.3, 1.4, 2.2, -1.7, -1.5, -0.8],
    [1.1, -0.6, -2.4, 0.4, -1.4, 3.8, 2.8],
])
#: Log odds for none, beside those of a word's shape.
NONE = 4.0
#: Log odds for equal labels of words that look alike, and of neighbours.
ALIKE, NEAR = 6.0, 1.5
SURE = 0.9
#: Digits from which a word can be a number of its own, and numbers with equal digits are alike.
MIN_DIGITS = 7
#: Messages are exchanged until none changes by more than this, or so many times if they never come to rest.
STILL, MOST_ROUNDS = 1e-3, 1000


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """The (start, place in KINDS, end) of all valid matches in order, and (start, end) of those that fail their test."""
    found, failed = [], []
    if "@" in text:
        last = 0
        for m in _DOMAIN.finditer(text):
            at = m.start()
            start = at
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                found.append((start, 0, m.end()))
                last = m.end()
    for m in _IP.finditer(text):
        ok = all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))
        found.append((m.start(), 1, m.end())) if ok else failed.append(m.span())
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19:
                found.append((m.start(), 2, m.end())) if _luhn(digits) else failed.append(m.span())
    if "+" in text:
        for m in _PHONE.finditer(text):
            ok = 9 <= sum(map(str.isdigit, m[0])) <= 15
            found.append((m.start(), 3, m.end())) if ok else failed.append(m.span())
    return sorted(found), failed


def _shape(word: str) -> list[float]:
    digits = sum("0" <= c <= "9" for c in word)
    return [1, "@" in word, min(digits, 16) / 16, digits / len(word), word.count(".") == 3, "-" in word or "(" in word, word[0] == "+"]


def _key(word: str) -> str:
    """Equal for words that look alike: their name before an @, or all digits, or else the word without punctuation."""
    if "@" in word:
        return word.partition("@")[0].lower()
    digits = re.sub("[^0-9]", "", word)
    return digits if len(digits) >= MIN_DIGITS else word.strip(".,;:!?()[]<>\"'").lower()


def _beliefs(unary: np.ndarray, links: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """Marginals of each node's labels by loopy belief propagation."""
    a = np.concatenate([links[:, 0], links[:, 1]])
    b = np.concatenate([links[:, 1], links[:, 0]])
    back = np.roll(np.arange(len(a)), len(links))
    same = np.exp(np.concatenate([strength, strength]))[:, None]
    messages = np.zeros((len(a), unary.shape[1]))
    for _ in range(MOST_ROUNDS):
        total = unary.copy()
        np.add.at(total, b, messages)
        out = total[a] - messages[back]
        out = np.exp(out - out.max(1, keepdims=True))
        # Equal labels weigh exp(strength), others 1.
        out = np.log(out.sum(1, keepdims=True) + (same - 1) * out)
        change = (out - out.max(1, keepdims=True) - messages) / 2
        messages += change
        if np.abs(change).max(initial=0) < STILL:
            break
    np.add.at(unary := unary.copy(), b, messages)
    p = np.exp(unary - unary.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def _spread(text: str, found: list[tuple[int, int, int]], failed: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Further spans: words that look like the found ones, or like each other and personal data."""
    words = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    known = np.full(len(words), -1)
    starts, ends = np.array(words).reshape(-1, 2).T
    for label, (start, end) in [(0, span) for span in failed] + [(k + 1, (a, b)) for a, k, b in found]:
        known[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end, "left")] = label
    if (known >= 0).all():
        return []
    own = [text[a:b] for a, b in words]
    seen: dict[str, list[int]] = {}
    links, strength = [], []
    for i, word in enumerate(own):
        if i and starts[i] - ends[i - 1] == 1:
            links.append((i - 1, i))
            strength.append(NEAR)
        # Words that look alike form a tree, so that a label reaches any number of them over few links.
        key = _key(word)
        alike = seen.setdefault(key, [])
        if alike:
            links.append((alike[(len(alike) - 1) // 2], i))
            strength.append(ALIKE if len(key) >= 7 or "@" in word else NEAR)
        alike.append(i)
    pairs = np.array(links, int).reshape(-1, 2)
    linked = known > 0
    while (half := linked[pairs].any(1) & ~linked[pairs].all(1)).any():
        linked[pairs[half]] = True
    shapes = np.array([_shape(w) for w in own])
    unary = shapes @ SHAPE_WEIGHTS.T
    unary[:, 0] += NONE
    # Scores and numbered items are shaped like parts of phone numbers, so only a found span can give them a label.
    short = ~linked & (shapes[:, 2] < MIN_DIGITS / 16)
    unary[short, 1:] = np.minimum(unary[short, 1:], unary[short, :1])
    # A shape that speaks against personal data counts once for all words that look alike: repeating
    # a word cut short must not outweigh the match that it stands for.
    against = unary.argmax(1) == 0
    times = np.ones(len(words))
    for alike in seen.values():
        times[alike] = len(alike)
    unary[against] /= times[against, None]
    unary[known >= 0] = -30
    unary[known >= 0, known[known >= 0]] = 30
    p = _beliefs(unary, pairs, np.array(strength))
    labels = np.where((known < 0) & (p[:, 1:].max(1) > SURE), p[:, 1:].argmax(1), -1)
    more: list[tuple[int, int, int]] = []
    for i in np.flatnonzero(labels >= 0):
        start = int(starts[i]) + len(own[i]) - len(own[i].lstrip("([<\"'"))
        end = int(ends[i]) - len(own[i]) + len(own[i].rstrip(".,;:!?)]>\"'"))
        if more and more[-1][1] == labels[i] and i and labels[i - 1] == labels[i] and starts[i] - ends[i - 1] == 1:
            more[-1] = (more[-1][0], more[-1][1], max(end, more[-1][2]))
        elif start < end:
            more.append((start, int(labels[i]), end))
    return more


def find(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The pattern's spans of a text, and all its spans, as (start, place in KINDS, end) in order."""
    found, failed = base_spans(text or "")
    return found, sorted(found + _spread(text or "", found, failed))


def spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds the column ``pii``: its fields ``base`` and ``spans`` list kind:start:end in code points, comma-joined.

    A null or empty text has no spans. A column called pii is replaced.
    """

    @F.pandas_udf("base string, spans string")
    def listed(texts: pd.Series) -> pd.DataFrame:
        line = lambda rows: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in rows)
        return pd.DataFrame([tuple(map(line, find(t))) for t in texts], columns=["base", "spans"])

    return documents.withColumn("pii", listed(text))


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with each span replaced by its kind in brackets; ``n_chars`` follows, if there is such a column."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            parts, last = [], 0
            for start, kind, end in find(t)[1]:
                if end > last:
                    parts += [t[last : max(start, last)], f"[{KINDS[kind]}]" if start >= last else ""]
                    last = end
            return "".join([*parts, t[last:]]) if parts else t

        return texts.map(one)

    out = documents.withColumn(text, redacted(text))
    return out.withColumn("n_chars", F.length(text).cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else out


def fit(texts: list[str], steps: int = 400) -> np.ndarray:
    """Weights like SHAPE_WEIGHTS, from the words in texts whose labels the patterns settle."""
    shapes, labels = [], []
    for text in texts:
        found, _ = base_spans(text)
        for m in _WORD.finditer(text):
            shapes.append(_shape(m[0]))
            labels.append(next((k + 1 for a, k, b in found if a < m.end() and m.start() < b), 0))
    x, y = np.array(shapes, float), np.eye(5)[labels]
    weights = np.zeros((5, x.shape[1]))
    for _ in range(steps):
        p = np.exp(x @ weights.T)
        weights += ((y - p / p.sum(1, keepdims=True)).T @ x) / len(x) - 1e-3 * weights
    return weights
