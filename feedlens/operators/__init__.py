"""DataFrame operators: posts, entities, statistics, issues, graph, approximate and learned."""
