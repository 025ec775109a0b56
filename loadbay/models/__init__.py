"""Statistical models trained on the order history."""
