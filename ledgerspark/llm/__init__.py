"""Operators for preparing language-model training data: sharding, filtering, deduplication,
search, labelling, packing and chat formatting. Nothing else in the library imports this
package."""
