"""Main text of web pages, by a recurrent labeller over the page's blocks.

A bidirectional LSTM reads the blocks of a page in order.  Each block is a vector of its hashed tag
path, its hashed words and its shape, so a block is judged by its own looks and by the whole page
around it.  The network is trained here, on page layouts composed from the roles below, filled with
text blocks from a bounded sample of the pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daycast.llm.html_blocks import blocks
from daycast.session import ship_package

Block = tuple[str, tuple[str, ...], float]

#: Pages whose texts fill the training layouts, their most characters, layouts per step and steps.
SAMPLE_PAGES = 300
SAMPLE_LENGTH = 200_000
BATCH = 32
STEPS = 500
PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 128, 16, 16
#: Blocks whose vectors are held at once, and bytes of pages that are parsed at once; a page above
#: either bound is read by itself, in parts.
BLOCKS_HELD = 20_000
BYTES_HELD = 4_000_000

#: Elements that wrap each part of a page, as paths of element, class and id words.
WRAPPERS = ["body", "body div wrapper", "body div page container", "body div site", "body div main content", "body main"]
ARTICLE = ["article", "article post", "div post", "div article body", "div entry content", "section article", "main article", "div story", "div content article text", "main", ""]
ARTICLE_BLOCKS = ["h1", "h2", "h3", "p", "p", "p", "p", "p", "ul li", "ol li", "blockquote p", "blockquote", "pre", "table tr td", "figure figcaption", "div", "div header h1", "header h1", ""]
OUTSIDE = {
    "menu": ["nav ul li", "nav", "div menu ul li", "ul menu li", "div navigation", "div navbar ul li", "header nav ul li", "div breadcrumb", "nav breadcrumbs", "div nav links", "ul nav li", "div pagination", "div tags", "div share", "div social"],
    "header": ["header", "header h1", "div header", "div masthead", "header p", "div banner", "div top bar", "header div logo"],
    "footer": ["footer", "footer p", "div footer", "div footer p", "footer ul li", "div copyright", "div site info"],
    "sidebar": ["aside", "aside p", "aside h3", "aside ul li", "div sidebar", "div sidebar p", "div sidebar ul li", "div widget", "div related ul li", "section related", "div recommended", "div trending"],
    "notice": ["div cookie notice", "div cookie banner p", "div notice", "div consent", "div alert", "div notification", "div popup", "div modal p", "div gdpr", "section notice p"],
    "advert": ["div ad", "div ads", "div advert", "div advertisement", "div sponsored", "div promo", "aside ad", "div banner ad", "section ad p", "div sponsor p"],
    "form": ["form", "form p", "form div", "div newsletter form", "form search", "form label", "form fieldset", "div subscribe", "div login form", "div signup"],
    "comments": ["div comments", "div comments p", "section comments p", "section comments div comment", "ul comments li", "ol commentlist li", "div comment", "div comment body p", "div comments article comment p", "div disqus", "div replies", "section comments h2", "article comment p", "div discussion"],
}


def _hashed(words: list[str], size: int, table: dict[str, int]) -> np.ndarray:
    """Signed feature hashing of words, scaled to the number of words."""
    for word in set(words).difference(table):
        table[word] = crc32(word.encode()) % (2 * size)
    counts = np.bincount([table[word] for word in words] or [0], minlength=2 * size)
    return (counts[:size] - counts[size:]) / max(len(words), 1) ** 0.5


class BlockVectors:
    """Vectors of blocks; remembers the hashes of words it has seen, up to a bound."""

    size = PATH_SIZE + WORD_SIZE + 5

    def __init__(self) -> None:
        self.tags: dict[str, int] = {}
        self.words: dict[str, int] = {}

    def __call__(self, page: list[Block]) -> np.ndarray:
        if len(self.words) > 200_000:
            self.words = {}
        out = np.zeros((len(page), self.size), np.float32)
        for i, (text, path, linked) in enumerate(page):
            words = text.lower().split()
            out[i, :PATH_SIZE] = 2 * _hashed(list(dict.fromkeys(path)), PATH_SIZE, self.tags)
            out[i, PATH_SIZE:-5] = 0.3 * _hashed(words, WORD_SIZE, self.words)
            out[i, -5:] = np.log1p(len(words)) / 3, linked, text[-1] in ".!?:\"”", text[0].isupper(), 1.0
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block: does it belong to the main text?"""

    def __init__(self, inputs: int, hidden: int = HIDDEN_SIZE, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / shape[0] ** 0.5).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": draw(2 * hidden, 1), "skip": draw(inputs, 1), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": draw(inputs, 4 * hidden), f"{way}_own": draw(hidden, 4 * hidden), f"{way}_bias": np.zeros(4 * hidden, np.float32)}
            self.weights[f"{way}_bias"][hidden : 2 * hidden] = 1  # remember at first

    def _run(self, x: np.ndarray, mask: np.ndarray, way: str, kept: list | None = None, start: tuple | None = None) -> tuple[np.ndarray, tuple]:
        """Hidden states (time, page, unit) and the last one; padded steps carry the state on.

        ``kept`` takes what training needs of each step; ``start`` is where an earlier part ended.
        """
        w, n = self.weights, self.hidden
        gates_in = x @ w[f"{way}_in"] + w[f"{way}_bias"]
        h, c = start or [np.zeros((x.shape[1], n), np.float32)] * 2
        states = np.zeros((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if way == "ahead" else reversed(range(len(x))):
            gates = gates_in[t] + h @ w[f"{way}_own"]
            i, f, o = (_sigmoid(gates[:, k * n : (k + 1) * n]) for k in range(3))
            g = np.tanh(gates[:, 3 * n :])
            on = mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            if kept is not None:
                kept.append((t, i, f, o, g, h, c, squashed, on))
            h, c = on * o * squashed + (1 - on) * h, on * new + (1 - on) * c
            states[t] = h
        return states, (h, c)

    def predict(self, pages: list[list[Block]], vectors: BlockVectors) -> np.ndarray:
        """Probabilities (time, page); long pages are read in parts, once in each direction."""
        w, longest = self.weights, max(map(len, pages))
        step = max(BLOCKS_HELD // len(pages), 1)
        # The way back begins with the part that the way ahead ended with.
        part = lru_cache(1)(lambda at: _padded([vectors(page[at : at + step]) for page in pages]))
        logits = np.zeros((longest, len(pages)), np.float32) + w["bias"]
        for k, way in enumerate(("ahead", "back")):
            state, out = None, w["out"][k * self.hidden : (k + 1) * self.hidden]
            for at in range(0, longest, step)[:: 1 if way == "ahead" else -1]:
                x, mask = part(at)
                states, state = self._run(x, mask, way, start=state)
                logits[at : at + step] += (states @ out)[..., 0]
                if way == "ahead":
                    logits[at : at + step] += (x @ w["skip"])[..., 0]
        return _sigmoid(logits)

    def gradients(self, x: np.ndarray, mask: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by back-propagation through time."""
        w, n, grads = self.weights, self.hidden, {}
        runs: dict[str, list] = {"ahead": [], "back": []}
        states = np.concatenate([self._run(x, mask, way, kept)[0] for way, kept in runs.items()], 2)
        logits = (states @ w["out"] + x @ w["skip"] + w["bias"])[..., 0]
        error = ((_sigmoid(logits) - wanted) * mask / mask.sum())[..., None]
        grads["out"], grads["skip"] = np.tensordot(states, error, ((0, 1), (0, 1))), np.tensordot(x, error, ((0, 1), (0, 1)))
        grads["bias"] = error.sum((0, 1))
        into = error @ w["out"].T
        for k, way in enumerate(runs):
            gates_error = np.zeros((*x.shape[:2], 4 * n), np.float32)
            own = np.zeros_like(w[f"{way}_own"])
            dh = dc = np.zeros((x.shape[1], n), np.float32)
            for t, i, f, o, g, h, c, squashed, on in reversed(runs[way]):
                dh = dh + into[t, :, k * n : (k + 1) * n]
                through = on * dh
                cell = on * dc + through * o * (1 - squashed**2)
                step = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f), through * squashed * o * (1 - o), cell * i * (1 - g**2)], 1)
                gates_error[t] = step
                own += h.T @ step
                dh, dc = (1 - on) * dh + step @ w[f"{way}_own"].T, (1 - on) * dc + cell * f
            grads[f"{way}_own"], grads[f"{way}_bias"] = own, gates_error.sum((0, 1))
            grads[f"{way}_in"] = np.tensordot(x, gates_error, ((0, 1), (0, 1)))
        return grads


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as (time, page, feature) and which steps are real."""
    longest = max(len(page) for page in pages)
    x, mask = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32), np.zeros((longest, len(pages)), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i], mask[: len(page), i] = page, 1
    return x, mask


def compose_page(texts: list[str], rng: np.random.Generator) -> list[tuple[str, tuple[str, ...], float, bool]]:
    """A made-up layout: blocks with path, link share and whether they are main text."""
    pick = lambda options: options[int(rng.integers(len(options)))]
    wrapper, article = pick(WRAPPERS).split(), pick(ARTICLE).split()
    around = ("html", *wrapper) if rng.random() < 0.9 else ()
    page: list[tuple[str, tuple[str, ...], float, bool]] = []

    def add(path: str, inside: bool, words: int, linked: float, main: bool) -> None:
        text = " ".join(pick(texts).split()[:words])
        page.append((text, (*around, *(article if inside else []), *path.split()), linked, main))

    def outside(role: str, inside: bool = False) -> None:
        path = pick(OUTSIDE[role])
        links = {"menu": 1.0, "sidebar": float(rng.random() < 0.5), "footer": float(rng.random() < 0.3)}.get(role, 0.0)
        long = role in ("comments", "notice", "advert", "sidebar")
        for _ in range(int(rng.integers(1, 8)) if role in ("menu", "comments", "sidebar") else int(rng.integers(1, 3))):
            add(path, inside, int(rng.integers(1, 60 if long else 8)), links, False)

    for role in ("notice", "header", "menu", "advert", "sidebar", "form"):
        if rng.random() < 0.4:
            outside(role)
    add(pick(["h1", "h1", "h2", "header h1", "div title"]), True, int(rng.integers(2, 15)), 0.0, True)
    for _ in range(int(rng.integers(1, 25))):
        if rng.random() < 0.06:
            outside(pick(["advert", "sidebar", "form", "notice", "menu"]), True)
        add(pick(ARTICLE_BLOCKS), True, int(rng.integers(1, 200)), float(rng.random() < 0.03), True)
    if rng.random() < 0.2:
        outside("comments", True)
    for role in ("comments", "sidebar", "advert", "form", "menu", "notice", "footer"):
        if rng.random() < 0.4:
            outside(role)
    return page


def train_labeller(texts: list[str], steps: int = STEPS, seed: int = 1) -> BlockLabeller:
    """Fit with Adam on composed layouts."""
    rng, vectors = np.random.default_rng(seed), BlockVectors()
    model = BlockLabeller(BlockVectors.size, seed=seed)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        made = [compose_page(texts, rng) for _ in range(BATCH)]
        x, mask = _padded([vectors([block[:3] for block in page]) for page in made])
        wanted = np.zeros(mask.shape, np.float32)
        for i, page in enumerate(made):
            wanted[: len(page), i] = [block[3] for block in page]
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for k, grad in model.gradients(x, mask, wanted).items():
            mean[k] = 0.9 * mean[k] + 0.1 * grad
            square[k] = 0.99 * square[k] + 0.01 * grad**2
            model.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str], model: BlockLabeller, vectors: BlockVectors) -> list[str]:
    """The main text of each page, its blocks joined by a space."""
    found = [blocks(page) for page in pages]
    out = [""] * len(pages)
    order = sorted((i for i, page in enumerate(found) if page), key=lambda i: len(found[i]))
    while order:
        # Pages of like length go together, as many as the longest of them allows.
        count = max(min(64, BLOCKS_HELD // len(found[order[-1]])), 1)
        part, order = order[-count:], order[:-count]
        scores = model.predict([found[i] for i in part], vectors)
        for k, i in enumerate(part):
            out[i] = " ".join(block[0] for block, score in zip(found[i], scores[:, k]) if score > 0.5)
    return out


def _sampled_texts(pages: DataFrame) -> list[str]:
    """Text blocks of the ``SAMPLE_PAGES`` pages whose ids have the smallest hashes, in any file layout."""
    usable = pages.filter(F.length("html").between(1, SAMPLE_LENGTH))
    mark = F.xxhash64("page_id").alias("mark")
    last = usable.select(mark).distinct().orderBy("mark").limit(SAMPLE_PAGES).agg(F.max("mark")).first()[0]
    sample = usable.select(mark, "html").filter(F.col("mark") <= F.lit(last).cast("long")).groupBy("mark").agg(F.min("html").alias("html"))
    return [block[0] for row in sorted(sample.collect()) for block in blocks(row["html"])]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row.

    A page without main text, or null or empty HTML, gives an empty text.  Rows that repeat an id
    are extracted each.  Pages may be of any length and may leave any tag open.
    """
    ship_package(pages.sparkSession)
    narrow = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    model = pages.sparkSession.sparkContext.broadcast(train_labeller(_sampled_texts(narrow) or ["Some words of text."]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = BlockVectors()
        for whole in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(whole.column(2)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < whole.num_rows:
                fits = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BYTES_HELD, "right"))
                batch = whole.slice(at, max(min(fits - at, 256), 1))
                at += batch.num_rows
                found = main_texts([html or "" for html in batch.column(2).to_pylist()], model.value, vectors)
                sizes = pa.array([len(text) for text in found], pa.int64())
                columns = [batch.column(0), batch.column(1), pa.array(found, pa.string()), sizes]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return narrow.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
