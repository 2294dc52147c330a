"""Pure-Python reference implementation of the conversation trie."""

from __future__ import annotations

import hashlib
from collections import defaultdict


def reference_conversations(rows) -> dict[int, list[tuple[str, str]]]:
    """Group ``(conv_id, turn, role, text)`` rows into an ordered list of ``(role, text)`` per conversation."""
    conversations = defaultdict(list)
    sortable_rows = [
        (turn is not None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    for *_, role, text, conv_id in sorted(
        row for row in sortable_rows if row[-1] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return a summary row per trie node, recursively grouping conversations by their next turn."""
    rows = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        terminal_ids_hash = hashlib.sha256(
            ",".join(map(str, children.pop((), []))).encode()
        ).hexdigest()
        child_stats = [
            visit(group, depth + 1, conv_ids[0], turn[0][1])
            for turn, group in children.items()
        ]
        n_leaves = sum(child_leaves for child_leaves, _ in child_stats) or 1
        bytes_saved = sum(child_bytes for _, child_bytes in child_stats) + (
            len(conv_ids) - 1
        ) * len(text.encode())
        rows.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(children),
                n_leaves,
                bytes_saved,
                terminal_ids_hash,
            )
        )
        return n_leaves, bytes_saved

    visit(sorted(conversations), 0, None, "")
    return sorted(rows)
