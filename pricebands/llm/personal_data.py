"""Personal data in documents: exact patterns, and a skip-chain random field for what they miss.

Patterns find well-formed e-mail and IP addresses, card and phone numbers. A
partial or differently written repeat ("555-0100" after "+1 (202) 555-0100")
escapes them. Tokens with a digit or ``@`` are therefore also labelled by a
conditional random field. Its factors are the shape of a token, neighbouring
tokens, and tokens with the same digits or address anywhere in the document.
Equal tokens share one more node, so each repeat is two links from every other,
however many there are. These distant links make the field loopy; messages are
passed along all links until they stop changing. All weights are fitted one factor
at a time from counts of the patterns' labels over all documents. A token without
a label that equals a labelled one, or that a pattern matches only when it stands
alone, is what the patterns miss, so it isn't counted.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.llm.batches import add_columns, as_strings, set_aside

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
DIGITS = re.compile(r"[0-9]+")
LETTER = re.compile(r"[^\W\d_]")
SEPARATOR = re.compile(r"[0-9]([^0-9])[^0-9]*[0-9]")
SEPARATORS = ".-:/()"
TOKEN = re.compile(r"[^ \t-\r]+")
EDGE = " .,;:!?\"'()[]{}<>#*$%&|="

# Messages are at rest when no log weight in them changes by more than this.
AT_REST = 1e-3
# Messages can swing on loops; after so many rounds each step is a little shorter than the last.
FREE_ROUNDS = 200
MIN_PROBABILITY = 0.9


def luhn(digits: str) -> bool:
    """True if the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each pattern match in order; the leftmost of overlapping ones of a kind."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        done = found.end() if found else at + 1
        if found:
            spans.append((start, 0, done))
        at = text.find("@", done)
    if not DIGIT.search(text):
        return spans
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(DIGIT.findall(m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def shape(token: str) -> str:
    """What a token looks like, as a fixed set of features, so there are few shapes in any corpus.

    These are ``@``, a leading ``+``, letters, the first separator between digits, the
    number of digit groups up to 5 and of digits up to 20, and whether the digits could
    be a card number.
    """
    groups = DIGITS.findall(token)
    digits = "".join(groups)
    between = SEPARATOR.search(token)
    marks = ("@" if "@" in token else "") + ("+" if token[0] == "+" else "") + ("a" if LETTER.search(token) else "")
    separator = "" if not between else between[1] if between[1] in SEPARATORS else "?"
    return f"{marks} {separator} {min(len(groups), 5)} {min(len(digits), 20)} {14 <= len(digits) <= 19 and luhn(digits)}"


class Graph:
    """Tokens with a digit or ``@`` of some texts, their pattern labels and the links between them.

    Nodes from ``len(start)`` on are shared by the equal tokens of a text. They
    have the label that a pattern gave most of these, or 0 if none has one.
    """

    def __init__(self, texts: list[str]):
        self.spans, self.text_of, self.start, self.end = [], [], [], []
        self.shapes, self.labels, self.links, self.equal, self.missed = [], [], [[], []], [], []
        for i, text in enumerate(texts):
            self.spans.append(spans := pattern_spans(text))
            if "@" in text or DIGIT.search(text):
                self._add(i, text, spans)
        self._share()
        self.links = [np.array(x, int).reshape(-1, 2) for x in self.links]

    def _share(self) -> None:
        """Adds the shared nodes, and marks the tokens whose own label is ``clear``."""
        labels, self.text_of = self.labels, np.array(self.text_of, int)
        clear, shared = np.ones(len(labels), bool), []
        clear[np.array(self.missed, int)] = False
        for nodes in self.equal:
            found = Counter(labels[n] for n in nodes if labels[n])
            self.links[1] += [(n, len(labels) + len(shared)) for n in nodes]
            shared.append(min(found, key=lambda b: (-found[b], b)) if found else 0)
            if found:
                clear[[n for n in nodes if not labels[n]]] = False
        self.text_of = np.append(self.text_of, self.text_of[[nodes[0] for nodes in self.equal]]) if shared else self.text_of
        self.labels, self.clear = np.array(labels + shared, int), np.append(clear, np.ones(len(shared), bool))

    def _add(self, i: int, text: str, spans: list[tuple[int, int, int]]) -> None:
        seen: dict[str, list[int]] = {}
        before, span = None, 0
        by_end = sorted(spans, key=lambda s: s[2])
        for word, m in enumerate(TOKEN.finditer(text)):
            token = m[0].strip(EDGE)
            if not ("@" in token or DIGIT.search(token)):
                continue
            node, start = len(self.start), m.start() + m[0].index(token)
            end = start + len(token)
            while span < len(by_end) and by_end[span][2] <= start:
                span += 1
            over = next((s for s in by_end[span:span + 4] if s[0] < end), None)
            self.text_of.append(i)
            self.start.append(start)
            self.end.append(end)
            self.shapes.append(shape(token))
            self.labels.append(over[1] + 1 if over else 0)
            if not over and pattern_spans(token):
                self.missed.append(node)
            if before == word - 1:
                self.links[0].append((node - 1, node))
            before = word
            key = token.lower() if "@" in token else "".join(DIGIT.findall(token))
            if len(key) >= 6:
                seen.setdefault(key, []).append(node)
        self.equal += [nodes for nodes in seen.values() if len(nodes) > 1]


def fit_field(docs: DataFrame, text: str = "text") -> dict:
    """Log weights of token shapes and of label pairs, from the pattern labels in all documents.

    Tasks send counts, not tokens; the driver gets one row for each shape, of which
    there are a few hundred, and the pairs of labels.
    """
    def count(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                graph, found = Graph(as_strings(batch.column(0).slice(start, 1000))), Counter()
                found.update(("shape", s, 0, b) for s, b, c in zip(graph.shapes, graph.labels.tolist(), graph.clear) if c)
                for kind, links in zip(("next", "same"), graph.links):
                    links = links[graph.clear[links].all(axis=1)]
                    found.update((kind, "", a, b) for a, b in graph.labels[links].tolist())
                rows = list(zip(*((*key, n) for key, n in found.items()))) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(rows, (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int64()))],
                    ["factor", "shape", "a", "b", "n"])

    counts = docs.select(text).mapInArrow(count, "factor string, shape string, a int, b int, n long")
    labels = range(len(KINDS) + 1)
    rows = (counts.groupBy("factor", "shape").agg(
        *(F.sum(F.when((F.col("a") == a) & (F.col("b") == b), F.col("n")).otherwise(0)).alias(f"n{a}{b}")
          for a in labels for b in labels)).collect())
    tables = {(r[0], r[1]): np.array(r[2:], float).reshape(len(labels), -1) for r in rows}
    weights = {"shapes": {s: np.log((t[0] + 0.1) / (t[0] + 0.1).sum()) for (f, s), t in tables.items() if f == "shape"}}
    for factor, unseen in (("next", 0.1), ("same", 0.01)):  # equal tokens hardly ever differ
        joint = tables.get((factor, ""), np.zeros((len(labels), len(labels)))) + unseen
        joint /= joint.sum()
        if factor == "same":
            weights["shared"] = np.log(joint.sum(0))
        weights[factor] = np.log(joint / joint.sum(1, keepdims=True) / joint.sum(0, keepdims=True))
    return weights


def label_probabilities(graph: Graph, weights: dict) -> np.ndarray:
    """Probability of each label for each token, after passing messages until they are at rest.

    Pattern labels are taken as seen; they inform the other tokens.
    """
    labels = len(KINDS) + 1
    none = np.log(np.append(0.96, np.full(labels - 1, 0.01)))
    own = np.tile(weights.get("shared", none), (len(graph.labels), 1))
    own[:len(graph.shapes)] = np.array([weights["shapes"].get(s, none) for s in graph.shapes]).reshape(-1, labels)
    seen = graph.labels > 0
    own[seen] = -20.0
    own[seen, graph.labels[seen]] = 0.0
    links = np.concatenate(graph.links)
    to = np.concatenate([links[:, 1], links[:, 0]])
    source = np.concatenate([links[:, 0], links[:, 1]])
    pair = np.concatenate([np.repeat(weights[f][None], len(x), 0) for f, x in zip(("next", "same"), graph.links)])
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(to)), len(links))  # the message the other way along the same link
    # Equal tokens have the same shape, which each knows already: their shared node gets the average of what else they know.
    known = own[source]
    known[to >= len(graph.shapes)] = weights.get("shared", none)
    share = 1 / np.where(to < len(graph.shapes), 1, np.bincount(to, minlength=len(own))[to])[:, None]
    sent = np.zeros((len(to), labels))
    moving, step, rounds = np.arange(len(to)), 0.5, 0  # links of texts whose messages still change
    while len(moving):
        heard = np.zeros_like(own)
        np.add.at(heard, to[moving], sent[moving])
        old = sent[moving]
        belief = known[moving] + heard[source[moving]] - sent[back[moving]]
        new = np.logaddexp.reduce(belief[:, :, None] + pair[moving], axis=1)
        new = (new - new.max(1, keepdims=True)) * share[moving]
        sent[moving] = old + step * (new - old)
        text = graph.text_of[to[moving]]
        changed = np.zeros(graph.text_of.max() + 1, bool)
        changed[text[step * np.abs(new - old).max(1) > AT_REST]] = True
        moving, rounds = moving[changed[text]], rounds + 1
        step *= 0.98 if rounds > FREE_ROUNDS else 1
    belief = own.copy()
    np.add.at(belief, to, sent)
    belief = belief[:len(graph.shapes)]
    belief = np.exp(belief - belief.max(1, keepdims=True))
    return belief / belief.sum(1, keepdims=True)


def find_spans(texts: list[str], weights: dict) -> tuple[list, list]:
    """Pattern spans of each text, and these together with the spans that the field adds."""
    graph = Graph(texts)
    every = [list(s) for s in graph.spans]
    if graph.start:
        chance = label_probabilities(graph, weights)
        best = chance.argmax(1)
        for node in np.flatnonzero((graph.labels[:len(best)] == 0) & (best > 0) & (chance.max(1) >= MIN_PROBABILITY)):
            every[graph.text_of[node]].append((graph.start[node], int(best[node]) - 1, graph.end[node]))
    return graph.spans, [sorted(s) for s in every]


def written(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of each span, comma-joined; offsets count code points and ends are exclusive."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def add_personal_data(docs: DataFrame, text: str = "text", weights: dict | None = None) -> DataFrame:
    """``docs`` with ``pattern_spans``, ``spans``, counts ``n_email`` to ``n_phone`` and ``redacted``.

    Counts are of pattern matches; ``spans`` also has what the random field
    adds. A null text is empty; its ``redacted`` stays null.
    """
    weights = fit_field(docs, text) if weights is None else weights

    def make():
        def work(texts):
            whole = as_strings(texts)
            base, every = find_spans(whole, weights)
            counts = [[sum(k == kind for _, k, _ in s) for s in base] for kind in range(len(KINDS))]
            clean = [redact(t, s) if old.is_valid else None for t, s, old in zip(whole, every, texts)]
            return [list(map(written, base)), list(map(written, every)), *counts, clean]
        return work
    return add_columns(docs, text, "pattern_spans string, spans string, n_email long, n_ip long, n_card long, "
                       "n_phone long, redacted string", make)


def redact_documents(docs: DataFrame) -> DataFrame:
    """Documents with personal data replaced in ``text``; ``n_chars`` follows the new text."""
    rows, names = set_aside(docs)
    clean = add_personal_data(rows, names["text"])
    new = {"text": F.col("redacted")}
    if "n_chars" in names:
        new["n_chars"] = F.length("redacted").cast(docs.schema["n_chars"].dataType)
    return clean.select(*(new.get(c, F.col(names[c])).alias(c) for c in docs.columns))


def personal_data_spans(spark, root: str) -> DataFrame:
    """Personal data found in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return add_personal_data(docs).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")
