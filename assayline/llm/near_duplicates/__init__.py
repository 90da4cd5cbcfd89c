"""Near-duplicate detection using Order MinHash and banded alignment."""

from assayline.llm.near_duplicates.classes import (
    drop_near_duplicates,
    near_duplicate_classes,
)
from assayline.llm.near_duplicates.sketches import OrderMinHash

__all__ = ["OrderMinHash", "drop_near_duplicates", "near_duplicate_classes"]
