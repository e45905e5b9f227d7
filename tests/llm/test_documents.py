"""Repeats, near duplicates, fingerprints, shards, rules, URLs, pages and scores on small tables."""

from __future__ import annotations

import math
import random
from collections import Counter
from zlib import crc32

import pytest

from emporium.llm import blocks, chunk_fingerprints, class_language_model, html_extraction, quality_rules, sharding, simhash, suffix_dedup, url_filters

DOCS = "doc_id long, text string"


def made_texts(seed: int, count: int, words: int) -> list[str]:
    """Random texts over a small vocabulary."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 9))) for _ in range(400)]
    return [" ".join(pick.choices(vocabulary, k=pick.randint(1, words))) for _ in range(count)]


def without_repeats(docs: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, bytes]]:
    """Brute force: removed bytes and what stays, for unique ids."""
    first: dict[bytes, int] = {}
    data = sorted((i, (t or "").encode()) for i, t in docs)
    for i, text in data:
        for at in range(len(text) - length + 1):
            first.setdefault(text[at : at + length], i)
    out = {}
    for i, text in data:
        gone = {b for at in range(len(text) - length + 1) if first[text[at : at + length]] < i for b in range(at, at + length)}
        out[i] = (len(gone), bytes(b for at, b in enumerate(text) if at not in gone))
    return out


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_repeats_by_brute_force(spark, monkeypatch, block_bytes):
    texts = made_texts(1, 60, 60)
    shared = "A passage that several documents have, with more than fifty bytes: éèê."
    texts += [texts[3], texts[3][10:], f"{texts[5]} {shared}", f"x{shared}{shared}y", shared, "ab" * 90, "ab" * 70, "z" * 300, "z" * 120, "\0" * 80 + "a", "\0" * 90, "", None]
    docs = list(enumerate(texts))
    monkeypatch.setattr(suffix_dedup, "text_blocks", lambda d: blocks.text_blocks(d, block_bytes))
    rows = suffix_dedup.remove_repeats(spark.createDataFrame(docs, DOCS).repartition(3), 50).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in rows} == without_repeats(docs, 50)


def test_stretches_around_a_common_phrase_are_split(spark, monkeypatch):
    phrase = " a phrase that most of the documents have "
    texts = [f"{a[:60]}{phrase}{b[:60]}" for a, b in zip(made_texts(8, 300, 60), made_texts(9, 300, 60), strict=True)]
    docs = list(enumerate([*texts, texts[7][5:], f"x{texts[9]}"]))
    sent, search = [], suffix_dedup.earlier_owners
    monkeypatch.setattr(suffix_dedup, "earlier_owners", lambda found, length: sent.append(found) or search(found, length))
    monkeypatch.setattr(suffix_dedup, "text_blocks", lambda d: blocks.text_blocks(d, 3000))
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 4000, raising=False)
    monkeypatch.setattr(suffix_dedup, "CROWDED_BYTES", 6000, raising=False)
    rows = suffix_dedup.remove_repeats(spark.createDataFrame(docs, DOCS).repartition(3), 50).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in rows} == without_repeats(docs, 50)
    sizes = [r[1] for r in sent[0].selectExpr("bucket", "octet_length(data) AS size").groupBy("bucket").sum("size").collect()]
    assert max(sizes) < 10_000


def test_near_duplicates_by_brute_force(spark):
    texts = made_texts(2, 40, 40)
    texts += [texts[0], texts[0].upper(), " ".join(texts[1].split()[:-1]), "", None, "one two"]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    prints = {i: r["fingerprint"] & (1 << 64) - 1 for i, r in rows.items()}
    for i, text in enumerate(texts):
        hashes = simhash.shingle_hashes(text or "", 3).tolist()
        assert prints[i] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: r["component_id"] for i, r in rows.items()} == root


def test_chains_of_links_become_one_component(spark):
    links = [(i + 1, i) for i in range(1, 20)] + [(90, 50), (91, 50), (92, 91)]
    found = simhash.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 1 for i in range(2, 21)}, 90: 50, 91: 50, 92: 50}


def test_chunks_survive_an_insertion():
    text = " ".join(made_texts(3, 30, 80)).encode()
    same, changed, other = (c[:, 0] for c in chunk_fingerprints.chunk_digests([text, text[:900] + b"inserted" + text[900:], b"", ][:2] + [text[::-1]]))
    assert len(set(same) & set(changed)) > 0.9 * len(same)
    assert not set(same) & set(other)
    alone = chunk_fingerprints.chunk_digests([text])[0]
    assert (alone == chunk_fingerprints.chunk_digests([b"before", text])[1]).all()


def test_shards_are_even_and_keep_groups(spark):
    texts = [f"text {i}" for i in range(100)] + ["big"] * 60 + ["pair a"] * 2 + ["pair b"] * 3 + [None, ""]
    rows = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), DOCS), 5).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in sorted(sizes) for i in range(sizes[s])]
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert len({shard[i] for i in (160, 161)}) == len({shard[i] for i in (162, 163, 164)}) == 1
    assert len({shard[i] for i in range(100, 160)}) <= 3


def test_text_statistics(spark):
    texts = ["a b c d e f a b c d e g", "one\none\n\n\n one\n", None, "  #x* |y|\t", "a a a a a a a"]
    rows = quality_rules.text_statistics(spark.createDataFrame(list(enumerate(texts)), f"{DOCS}")).orderBy("doc_id").collect()
    assert [r["n_words"] for r in rows] == [12, 3, 0, 2, 7]
    assert [r["n_repeat_words"] for r in rows] == [10, 0, 0, 0, 7]
    assert [r["n_dup_lines"] for r in rows] == [0, 1, 0, 0, 0]
    assert [(r["word_chars"], r["n_symbols"]) for r in rows][3] == (6, 4)


def test_rules_learned_from_labels_hold_on_other_documents(spark):
    good = made_texts(4, 150, 60)
    docs = [(i, f"{t} plain words follow here and there to make it long enough") for i, t in enumerate(good)]
    docs += [(1000 + i, " ".join(f"{w}###" for w in t.split()) + " a b c d e f g h i j") for i, t in enumerate(made_texts(5, 150, 60))]
    frame = spark.createDataFrame(docs, DOCS).selectExpr("*", "'mine' as n_words")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in docs if i % 2] + [(None, 1), (5, None)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["n_words"] for r in quality_rules.keep_good(frame, labels).collect()}
    assert set(kept.values()) == {"mine"}
    assert sum(i < 1000 for i in kept) > 140 and sum(i >= 1000 for i in kept) < 15


def test_urls(spark):
    urls = ["https://A.example.org/es/1", "http://b.com/de/x?y#z", "http://notorg/de/5", "x", None, "http://x.net?q=/a://b", "http://example.org/en/12", "http://example.org/en/2"]
    urls += [f"http://s{i}.com/de/{i}" for i in range(30)] + [f"http://s{i}.com/fr/{i}" for i in range(30)] + ["http://other.net/de/1"]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    rows = url_filters.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows[:8]] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("b.com", "/de/x", "com/de/"), ("notorg", "/de/5", None), ("", "", None),
        ("", "", None), ("x.net", "", None), ("example.org", "/en/12", "example.org/en/1"), ("example.org", "/en/2", "org/"),
    ]
    assert [r["verdict"] for r in rows[:2]] == ["block", "block"] and rows[3]["verdict"] == "allow"
    assert rows[-1]["verdict"] == "block"


def test_pages(spark):
    def page(body: str) -> str:
        return f'<html><body><nav><a href="/">Home</a></nav><div class="cookie notice">We bake</div><article><h1>T&eacute;st</h1>{body}</article><footer>&copy; us</footer>'

    pages = [(i, f"http://h.net/{i}", page(f"<p><b>First {i}<br>line<p>Sec\n ond &lt;b&gt;<script>no('</p>')</script></p><div id=comments><p>Me too</p></div>")) for i in range(3)]
    pages += [(7, None, None), (8, "http://one.net/", "plain text"), (9, "http://two.net/", "")]
    rows = {r["page_id"]: r["text"] for r in html_extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows == {**{i: f"Tést\nFirst {i} line\nSec ond <b>" for i in range(3)}, 7: "", 8: "plain text", 9: ""}


def extracted(spark, *bodies: str) -> list[str]:
    """The texts of pages of one host."""
    pages = [(i, f"http://h.net/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    rows = html_extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(rows, key=lambda r: r["page_id"])]


@pytest.mark.parametrize("opened", ['<div class="page has-sidebar">', '<div id="content" class="no-sidebar">', '<div class="social-widget">', "<form>"])
def test_names_do_not_remove_the_article(spark, opened):
    story = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(2)]
    bodies = [f'{opened}<p>{s}</p><div class="sidebar">Side {i}</div></div><footer>Foot {i}</footer>' for i, s in enumerate(story)]
    assert extracted(spark, *bodies) == story


def test_all_slots_stay_in_page_order(spark):
    stories = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(4)]
    bodies = [f"<div class=post><h1>Head {i}</h1><div class=lead>Lead {i}</div><div class=body><p>{s}</p></div></div>" for i, s in enumerate(stories)]
    assert extracted(spark, *bodies) == [f"Head {i}\nLead {i}\n{s}" for i, s in enumerate(stories)]


def test_repeated_text_is_the_template(spark):
    stories = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(4)]
    toc = "<div class=toc>On this site<ul><li>First<li>Second</ul></div>"
    bodies = [f"<main>{toc}<p>{s}</p>{'<div class=box><i>Read more</i><p>Box</div>' * (i + 1)}<p>End {i}</p></main>" for i, s in enumerate(stories)]
    assert extracted(spark, *bodies) == [f"{s}\nEnd {i}" for i, s in enumerate(stories)]
    assert extracted(spark, *bodies[:1] * 4) == [f"On this site\nFirst\nSecond\n{stories[0]}\nRead more\nBox\nEnd 0"] * 4


def test_headings_that_articles_share_stay(spark):
    stories = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(4)]
    bodies = [f"<h1>Site</h1><div><h2>On this site</h2><ul><li>First</ul></div><article><h2>Introduction</h2><p>{s}</p><h2>References</h2><ol><li><a href=/>Book {i}</a></ol></article>" for i, s in enumerate(stories)]
    assert extracted(spark, *bodies) == [f"Introduction\n{s}\nReferences\nBook {i}" for i, s in enumerate(stories)]


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ('<div class="related-work"><p>Others</p></div>', "Others"),
        ('<section id="comment-on-policy">Law</section>', "Law"),
        ('<figure class="banner">Flag</figure>', "Flag"),
        ('<div class="site-footer">Us</div><div data-id="menu" title="class=menu">Meal</div>', "Meal"),
        ("<a title=it's href=x>One</a> isn't", "One isn't"),
        ('<img alt="5" monitor">Screen<img alt="a > b">', "Screen"),
        ("2 < 3 <p title='>'>and <b>4</b>", "2 < 3\nand 4"),
    ],
)
def test_markup_inside_an_article(body, text):
    story = "word " * 60
    assert html_extraction.article(f"<article><p>{story}</p>{body}</article>", set()) == f"{story.strip()}\n{text}"


def test_scores(spark):
    first, second = made_texts(6, 2, 400)
    pick = random.Random(7)
    texts = [" ".join(pick.choices((first if i % 2 else second).split(), k=50)) for i in range(300)] + ["", None, "Never seen"]
    rows = {r["doc_id"]: r for r in class_language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), DOCS), seeds=100, classes=4).collect()}
    tokens = {i: [*(t or "").encode().translate(simhash.LOWER).split(), None] for i, t in enumerate(texts)}
    held = {i for i in tokens if crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, t in tokens.items() if i not in held for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in t)
        assert (rows[i]["held_out"], rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (i in held, len(t), sum(counts[w] > 0 for w in t), total)
        assert rows[i]["base_score"] == pytest.approx(base)
    assert sum(rows[i]["score"] for i in held) > sum(rows[i]["base_score"] for i in held) + len(held)


def test_scores_of_one_class_by_brute_force(spark):
    texts = [*made_texts(16, 60, 30), "", None, "Never seen", "never seen either"]
    rows = class_language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3), classes=1, seeds=5, prior=20.0).collect()
    tokens = {i: [*(t or "").encode().translate(simhash.LOWER).split(), None] for i, t in enumerate(texts)}
    learned = [t for i, t in tokens.items() if crc32(str(i).encode()) % 5 != 1]
    counts = Counter(w for t in learned for w in t)
    steps = Counter((a is None, b is None) for t in learned for a, b in zip([None, *t], t, strict=False))
    once = Counter(a is None for t in learned for a, b in zip([None, *t], t, strict=False) if b is not None and counts[b] == 1)
    total = sum(counts.values())

    def chance(a: str | None, b: str | None) -> float:
        known = a is None or counts[a] > 0
        after = sum(steps[a is None, x] for x in (True, False)) if known else 0
        new = ((once[a is None] if known else 0) + 20 * once.total() / total + 0.5) / (after + 21)
        if not counts[b]:
            return new
        size = counts[None] if b is None else total - counts[None]
        return ((steps[a is None, b is None] if known else 0) + 20 * size / total) / (after + 20) * (1 - new) * counts[b] / size

    expected = {i: sum(math.log10(chance(a, b)) for a, b in zip([None, *t], t, strict=False)) for i, t in tokens.items()}
    assert {r["doc_id"]: r["score"] for r in rows} == pytest.approx(expected)


def test_sweeps_move_words_beyond_the_first(spark):
    pick = random.Random(17)
    kinds = [[f"{k}{i}" for i in range(60)] for k in "abc"]
    texts = [" ".join(pick.choice(kinds[j % 3]) for j in range(60)) for _ in range(200)]
    scores = [class_language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), DOCS), classes=3, seeds=12, sweeps=n).where("held_out").groupBy().sum("score").first()[0] for n in (0, 3)]
    # Knowing the next word's kind leaves one word of 60.
    assert scores[1] > scores[0]
    held = sum(crc32(str(i).encode()) % 5 == 1 for i in range(200))
    assert scores[1] == pytest.approx(-held * 60 * math.log10(60), rel=0.05)


@pytest.mark.parametrize("operator", [suffix_dedup.remove_repeats, simhash.near_duplicates, sharding.assign_shards, class_language_model.score_texts])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_empty_pages_urls_and_labels(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_extraction.extract_text(none).count() == url_filters.filter_urls(none, {"org/": "allow"}).count() == 0
    assert quality_rules.judge(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int")).count() == 0
