"""Publishing results: exact-integer JSON documents and stamped run folders."""
