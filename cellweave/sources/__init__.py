"""Matrix sources and sinks: tables, text files, generators and resumable stores."""
