"""Writers and record formats for the delivery side: store documents, topic records, tables, indexes."""
