"""File-system helpers used to name, publish and guard directories."""

from __future__ import annotations

import os

from tagtide.sources import fs


def test_text_rename_and_containment(spark, scratch_dir):
    root = os.path.join(scratch_dir, "root")
    fs.write_text(spark, os.path.join(root, "a", "state.json"), '{"x": 1}')
    assert fs.exists(spark, os.path.join(root, "a"))
    assert fs.read_text(spark, os.path.join(root, "a", "state.json")) == '{"x": 1}'
    fs.rename(spark, os.path.join(root, "a"), os.path.join(root, "b"))
    assert fs.list_children(spark, root) == ["b"]
    assert fs.is_inside(spark, os.path.join(root, "b", "c"), root)
    assert fs.is_inside(spark, root, root)
    assert not fs.is_inside(spark, root + "x", root)
    fs.delete_own(spark, os.path.join(root, "b"))
    assert not fs.exists(spark, os.path.join(root, "b"))
