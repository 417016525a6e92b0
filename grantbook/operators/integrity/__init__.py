"""Database-style id generation, column defaults and constraint checks, applied to whole tables."""
