"""Feed changes against a plain comparison of responses, and the laws of headline clusters."""

from __future__ import annotations

import codecs
import json
import os
import re
from collections import defaultdict

import model
import numpy as np
import pytest

from feedlens.operators import clusters
from feedlens.plans import feed_jobs, topic_jobs

DECLARED = re.compile(rb"^(?:\xef\xbb\xbf)?<\?xml[^>]*?encoding=\"([^\"]*)\"")


def response_items(body: bytes) -> set[tuple] | None:
    """Distinct items of an RSS response, None for anything else."""
    declared = DECLARED.match(body)
    codec = codecs.lookup(declared[1].decode()).name if declared else "utf-8"
    if codec not in ("utf-8", "utf-16", "iso8859-1"):  # the standard parser reads no multi-byte character sets
        try:
            body = body.decode(codec)
        except ValueError:
            return None
    well_formed, root, channels = model.parse_rss(body)
    if not well_formed or root != "rss":
        return None
    return {(i["title"], i["date"], i["description"]) for c in channels if c["accepted"] for i in c["items"] if i["has_title"]}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_changes_equal_a_plain_comparison(spark, data_dir, tables):
    folder, last, expected = os.path.join(data_dir, tables), defaultdict(set), []
    rows = {tuple(r.items()): r for r in ({**r, "headers": None} for r in model.table_rows(folder, "polls"))}
    for poll in sorted(rows.values(), key=lambda r: (r["polled_at"], r["poll_id"])):
        items = response_items(poll["body"]) if poll["body"] else None
        if items is not None:
            before, last[poll["url"]] = last[poll["url"]], items
            expected += [(poll["poll_id"], poll["url"], "added", *i) for i in items - before]
            expected += [(poll["poll_id"], poll["url"], "removed", *i) for i in before - items]
    stored = {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(feed_jobs, "written", lambda df, name: stored.setdefault(name, df.checkpoint()))
        got = sorted(map(tuple, feed_jobs.feed_changes(spark, folder).collect()), key=str)
    assert got == sorted(expected, key=str)
    published = [json.loads(r.value) for r in stored["topic-feed-items"].collect()]
    assert sorted(str((m["title"], m.get("date"), m.get("description"))) for m in published) == sorted(str(e[3:]) for e in expected if e[2] == "added")
    assert stored["poll-rejects"].where("level = 'document' AND reason IS NOT NULL").count() > 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_polling_review_equals_a_plain_count(spark, data_dir, tables):
    folder, last, expected = os.path.join(data_dir, tables), {}, defaultdict(lambda: [0] * 5)
    for poll in sorted(model.table_rows(folder, "polls"), key=lambda r: (r["polled_at"], r["poll_id"])):
        seen, url = expected[poll["url"]], poll["url"]
        seen[0] += 1
        items = response_items(poll["body"]) if poll["body"] and poll["http_status"] != 304 else None
        if items is None:
            seen[1 if poll["http_status"] == 304 else 3] += 1
            continue
        before, last[url] = last.get(url), items
        seen[1 if items == before else 2] += 1
        seen[4] += bool(before and items and not before & items)
    got = {r.url: [r.polls, r.unchanged, r.changed, r.failed, r.gaps] for r in feed_jobs.polling_review(spark, folder).collect()}
    assert got == expected


def vectors_of(corpus: list[str]) -> np.ndarray:
    weights, out = model.bucket_idf(set(corpus)), np.zeros((len(corpus), 20))
    number = {title: i for i, title in enumerate(corpus)}
    for (title, bucket), count in model.hashed_counts(set(corpus)).items():
        out[number[title], bucket] = count * weights[bucket][1]
    return out


def test_headlines_are_close_to_their_own_cluster(spark, sf001):
    placed = {r.title: r.cluster for r in topic_jobs.cluster_headlines(spark, sf001).collect()}
    assert set(placed) == model.titles(sf001) and set(placed.values()) == set(range(10))
    titles = sorted(placed)
    vectors, own = vectors_of(titles), np.array([placed[t] for t in titles])
    means = np.stack([vectors[own == c].mean(axis=0) for c in range(10)])
    distances = ((vectors[:, None] - means) ** 2).sum(axis=2)
    assert distances[np.arange(len(own)), own].sum() <= 1.01 * distances.min(axis=1).sum()


def test_stored_centres_place_later_headlines(spark, tmp_path):
    """Headlines made up for the test: twelve themes of one word each, for ten clusters or fewer."""
    def frame(texts):
        return spark.createDataFrame([(t,) for t in texts], "title string")

    words = "storm flood market oil vote court match film virus school train budget".split()
    titles = frame([" ".join([w] * n) for w in words for n in range(1, 5)]).checkpoint()
    clusters.fit_clusters(titles).save(str(tmp_path))
    held = clusters.HeadlineClusters.load(spark, str(tmp_path))
    first = {r.title: r.cluster for r in held.place(titles).collect()}
    assert set(first.values()) == set(range(10))
    later = {r.title: r.cluster for r in held.place(frame(["storm storm storm", "STORM storm Storm", "unseen"])).collect()}
    assert later["storm storm storm"] == later["STORM storm Storm"] == first["storm storm storm"] and later["unseen"] in range(10)
    few = clusters.fit_clusters(frame(["a", "b", "b b"]).checkpoint())
    assert len({r.cluster for r in few.place(frame(["a", "b", "b b"])).collect()}) == len(few.centres) == 3
    assert clusters.fit_clusters(titles.limit(0)).place(titles.limit(0)).count() == 0
