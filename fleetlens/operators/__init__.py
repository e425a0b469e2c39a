"""DataFrame building blocks shared by the reports: polls, pairing, as-of joins, top-k, graph walks, profiles."""
