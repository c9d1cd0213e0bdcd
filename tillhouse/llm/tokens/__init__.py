"""Token ids for a training data loader, stored in grammar-compressed files that support random access."""
