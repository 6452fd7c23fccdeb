"""Expressions that format item names for request paths and archive slugs."""

# `url_encode` uses form encoding, which differs from URL path encoding for these four characters.
_URL_ENCODING_REPLACEMENTS = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def percent_encode(text: str) -> str:
    """Percent-encode every byte except ASCII letters, digits and `_.-~/`."""
    encoded = f"url_encode({text})"
    for form_encoded, path_encoded in _URL_ENCODING_REPLACEMENTS.items():
        encoded = f"replace({encoded}, '{form_encoded}', '{path_encoded}')"
    return encoded


def request_path(
    name: str = "market_hash_name", paint_index: str = "paint_index"
) -> str:
    """Build the feed request path for an item's sales. A NULL or 0 paint index requests all indexes."""
    query_string = (
        f"IF({paint_index} != 0, concat('?paint_index=', string({paint_index})), '')"
    )
    return f"concat('/history/', {percent_encode(name)}, '/sales', {query_string})"


def slug(name: str = "market_hash_name") -> str:
    """Lowercase the name and replace spaces with underscores."""
    return f"lower(replace({name}, ' ', '_'))"
