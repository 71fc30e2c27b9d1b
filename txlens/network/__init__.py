"""Payment graph analysis: edges, clusters, flows and cycles."""
