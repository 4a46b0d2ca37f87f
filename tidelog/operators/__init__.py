"""DataFrame operators: record transforms, aggregates, tables, changelogs, documents."""
