"""Feed schemas, delimited-file scans, quarantine and file manifests."""
