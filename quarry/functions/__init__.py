"""Column expressions: text folding, epoch and calendar conversions, JSON access, masks."""
