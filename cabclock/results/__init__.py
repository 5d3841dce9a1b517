"""Result store queries: lookups, bulk requests and audits of stored runs."""
