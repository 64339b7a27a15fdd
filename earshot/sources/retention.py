"""Find and remove files that a store's current tables no longer reference."""

from __future__ import annotations

from earshot.sources.files import HadoopFolder
from earshot.sources.store import Store


def list_obsolete_paths(store: Store) -> list[str]:
    """Return the root-relative paths of old table versions and of orphan files left by failed jobs."""
    root = HadoopFolder(store.spark, store.root)
    snapshot = store.snapshot()
    referenced = {part for name in snapshot.tables() for part in snapshot.parts(name)}
    partially_referenced = {
        _get_folder_prefix(part) for part in referenced
    } - referenced
    paths = []
    for folder in root.matching("[!_]*/*"):
        paths += (
            root.matching(f"{folder}/[!_.]*")
            if folder in partially_referenced
            else [folder]
        )
    return sorted(set(paths) - referenced)


def remove_own_obsolete_paths(store: Store) -> list[str]:
    """Remove the obsolete paths written by this ``Store`` instance and return the full paths of those that remain.

    Files written by earlier jobs are never removed here. A DataFrame that still reads a removed version will fail.
    """
    root = HadoopFolder(store.spark, store.root)
    remaining_paths = []
    for path in list_obsolete_paths(store):
        if _get_folder_prefix(path) not in store.own_folders or not root.remove(path):
            remaining_paths.append(root.child(path))
    return remaining_paths


def _get_folder_prefix(path: str) -> str:
    return "/".join(path.split("/")[:2])
