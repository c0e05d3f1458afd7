"""Main-text extraction and embedding links on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cartlake.llm import embedding_dedup, html_extraction
from cartlake.llm.html_blocks import blocks
from cartlake.llm.suffix_blocks import repeated_blocks


def page(k: int, frame: str = "<article>%s</article>") -> tuple[str, str]:
    """A made-up page and its main text."""
    rng = np.random.default_rng(k)
    parts = [" ".join("".join(rng.choice(list("abcdeimnorst"), 5)) for _ in range(rng.integers(5, 40)))
             for _ in range(rng.integers(2, 6))]
    body = "<h1>%s</h1>" % parts[0] + "".join(f"<p>{p}\n &amp; <b>more</b></p>" for p in parts[1:])
    text = " ".join([parts[0]] + [f"{p} & more" for p in parts[1:]])
    return ("<html><head><title>t</title><script>var a = '</p>';</script></head><body>"
            "<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>"
            + frame % body + "<div class='ad'>Buy now</div><footer>&copy; us</footer></body></html>",
            text)


@pytest.fixture(scope="module")
def labeller():
    return html_extraction.train([page(k)[0] for k in range(60)])


def test_main_text_is_found_in_known_and_in_other_layouts(spark, labeller):
    frames = ["<article>%s</article>", "<main>%s</main>", "<div class='post-content'>%s</div>"]
    cases = [page(k, frames[k % 3]) for k in range(100, 130)] + [(None, ""), ("", ""), ("<p", "")]
    table = spark.createDataFrame([(i, html, "old") for i, (html, _) in enumerate(cases)],
                                  "page_id long, html string, text string")
    rows = html_extraction.extract(table, labeller).collect()
    assert [r.text for r in sorted(rows)] == [text for _, text in cases]
    assert html_extraction.extract(table.where("false"), labeller).count() == 0


def test_training_pages_come_from_the_whole_table(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "train", lambda pages: pages)
    rows = [(i, f"<p>{'first' if i < 300 else 'second'} site, page {i}") for i in range(600)]
    rows += [(600 + i, "<p>copy") for i in range(300)] + [(900, None), (901, "")]
    chosen = html_extraction.fit(spark.createDataFrame(rows, "page_id long, html string"), 100)
    assert len(set(chosen)) == len(chosen) == 100
    assert all(sum(site in html for html in chosen) > 25 for site in ("first", "second"))
    assert html_extraction.fit(spark.createDataFrame([], "page_id long, html string")) == []


def test_training_reads_long_pages_to_their_end(monkeypatch):
    seen, inputs = set(), html_extraction.inputs
    monkeypatch.setattr(html_extraction, "inputs", lambda page: seen.update(
        b.text for b in page if b.path == ("article", "p")) or inputs(page))
    html_extraction.train(["<article>" + "".join(f"<p>{i}" for i in range(200))], steps=20)
    assert len(seen) > 190


def test_blocks_of_broken_markup():
    found = blocks("<div>a<br>b <i>c</i>d<!-- x --><p>e<p>f &lt;g<script>h</script><td>i</div> j &am")
    assert [b.text for b in found] == ["a", "b cd", "e", "f <g", "i", "j &am"]


@pytest.mark.parametrize("page, texts", [
    ("<p>a</p><div title=it's>b</div><p>it's c</p><p>d</p>", ["a", "b", "it's c", "d"]),
    ('<p>a<img alt=5">b', ["a", "b"]), ("<p class = 'x>y'>a<p data-x=a=\"b>c<p id=\"1>2\" k>d", ["a", "c", "d"]),
    ('<p title="open>a<p>b', ["a", "b"]), ("<p =>a<p a= >b", ["a", "b"])])
def test_quotes_count_only_as_values(page, texts):
    assert [b.text for b in blocks(page)] == texts


@pytest.mark.parametrize("start", ["<body><p>a", "<p>a", "<img src=i>a", "a"])
def test_a_head_without_end_tag_hides_no_text(start):
    head = "<html><head>\n<meta charset=utf-8><title>t</title>\n<noscript><p>n</noscript>\n"
    for end in ("", "</head>"):
        assert [b.text for b in blocks(f"{head}{end}{start}<p>b</body></html>")] == ["a", "b"]


def test_merged_order_is_that_of_all_rotations():
    rng = np.random.default_rng(1)
    shards = [rng.integers(97, 100, n).astype(np.uint8) for n in (120, 77, 40)]
    position, block = repeated_blocks(shards, 6)
    rotations = [bytes(np.roll(s, -k)[:6]) for s in shards for k in range(len(s))]
    assert [rotations[p] for p in position] == sorted(rotations)
    assert len(set(zip(block, (rotations[p] for p in position)))) == len(set(rotations))


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 12))
    vectors = [c + rng.normal(size=12) * 0.15 for c in centres for _ in range(12)]
    vectors += [vectors[5]] * 30 + [3 * vectors[7]]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows += [(len(rows) + k, v) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    for _ in unit:
        label = np.array([label[own].min() for own in near])
    found = sorted(embedding_dedup.near_duplicates(table).collect())
    assert [r.n_links for r in found] == [*(near.sum(axis=1) - 1), *[0] * len(odd)]
    assert [r.component_id for r in found[: len(unit)]] == label.tolist()
    assert all(r.kept and r.component_id == r.vec_id for r in found[len(unit):])
    assert embedding_dedup.near_duplicates(table.where("false")).count() == 0
