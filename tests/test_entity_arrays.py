"""Array-valued entity queries against a plain Python regrouping of the mention rows."""

import os
from collections import defaultdict

from feedlens.plans import queries as q


def test_post_entities_and_index_regroup_the_mentions(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    mentions = q.entities_detect(spark, folder).collect()
    per_post, per_entity, matches = defaultdict(set), defaultdict(set), defaultdict(int)
    for m in mentions:
        per_post[(m.fetch_id, m.post_pos)].add((m.entity_type, m.entity_name))
        per_entity[(m.entity_type, m.entity_name)].add((m.fetch_id, m.post_pos))
        matches[(m.fetch_id, m.post_pos)] += 1
    got_posts = {(r.fetch_id, r.post_pos): r for r in q.post_entities(spark, folder).collect()}
    assert set(got_posts) == set(per_post)
    for key, row in got_posts.items():
        assert [tuple(e) for e in row.entities] == sorted(per_post[key])
        assert row.matches == matches[key]
    got_index = {(r.entity_type, r.entity_name): r for r in q.entity_post_index(spark, folder).collect()}
    assert set(got_index) == set(per_entity)
    for key, row in got_index.items():
        assert [tuple(p) for p in row.posts] == sorted(per_entity[key])
        assert row.n_posts == len(per_entity[key])
