"""DataFrame -> DataFrame operators: cleaning, sequencing, features, profiles, metrics, rules, drift, registry."""
