"""Column functions: text normalisation, date parsing and epoch conversion."""
from warehouse_kit.functions.text import canonical_name, normalize_text, split_field, split_fields

__all__ = [
    "canonical_name",
    "normalize_text",
    "split_field",
    "split_fields",
]
