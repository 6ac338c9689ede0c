"""Soft deletion of folders in a store.

The library never deletes from a store, regardless of its location. A folder that is no longer
needed gets a marker file, which hides it from the library's readers and tells the store's owner
that it can be purged.
"""

from shoplake.sources.files import Folder

OBSOLETE_MARKER = "_OBSOLETE"


def mark_obsolete(folder: Folder) -> None:
    if folder.exists() and not (folder / OBSOLETE_MARKER).exists():
        folder.write_text(OBSOLETE_MARKER)


def list_active_folders(folder: Folder, pattern: str) -> list[str]:
    """Return the sorted subfolders that match ``pattern`` and are not marked obsolete."""
    markers = folder.glob(f"{pattern}/{OBSOLETE_MARKER}")
    return sorted(folder.glob(pattern) - {path.rpartition("/")[0] for path in markers})


def list_obsolete_folders(root: Folder, max_depth: int = 5) -> list[Folder]:
    """Return the obsolete folders under ``root`` so that their owner can purge them."""
    patterns = ("*/" * depth + OBSOLETE_MARKER for depth in range(1, max_depth + 1))
    markers = sorted(marker for pattern in patterns for marker in root.glob(pattern))
    return [root / marker.rpartition("/")[0] for marker in markers]
