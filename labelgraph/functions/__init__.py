"""Column expressions shared by the operators."""

from labelgraph.functions.hashing import DEFAULT_SEED, HASH_BITS, seeded_hash
from labelgraph.functions.numeric import safe_ratio, decimal_text, weight_to_fixed
from labelgraph.functions.xml import xml_attr

__all__ = [
    "DEFAULT_SEED",
    "HASH_BITS",
    "seeded_hash",
    "safe_ratio",
    "decimal_text",
    "weight_to_fixed",
    "xml_attr",
]
