"""Load, register, audit and update the persisted star schema."""
