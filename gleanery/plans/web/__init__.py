"""The page store: fetching and parsing web pages and following the links between them."""
