"""Physical table plans: layouts, swaps, summaries and file maintenance."""
