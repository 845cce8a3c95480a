"""Landing tables, batch layout, manifests, readers and sinks."""
