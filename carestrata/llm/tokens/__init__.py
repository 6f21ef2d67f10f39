"""Token counting and packing into training sequences."""
