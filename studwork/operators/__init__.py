"""DataFrame transformations. Publishing outputs is left to the jobs in ``plans``."""
