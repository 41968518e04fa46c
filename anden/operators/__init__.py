"""DataFrame -> DataFrame steps. Every key implicitly starts with ``feed_id``."""
