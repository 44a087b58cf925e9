"""DataFrame operators over record logs (batch, and streaming where noted)."""
