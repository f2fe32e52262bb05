from trinket.cli import main

raise SystemExit(main())
